-- Each cohort patient's screen with the lowest visit number.
WITH ranked AS (
    SELECT *
    FROM stress_scores
    QUALIFY row_number() OVER (
        PARTITION BY mrn
        ORDER BY visit_number NULLS FIRST, score IS NULL, created_ts NULLS FIRST, score, clinic NULLS FIRST, specialty
    ) = 1
)
SELECT mrn, clinic AS first_clinic, specialty AS first_specialty, score AS first_score
FROM (SELECT DISTINCT mrn FROM visit_cohort)
LEFT JOIN ranked USING (mrn)
