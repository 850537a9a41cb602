-- The screen charted first, beside the reported first screen.
SELECT
    mrn, created_ts AS earliest_ts, clinic AS earliest_clinic, score AS earliest_score, first_clinic, first_score,
    (clinic IS DISTINCT FROM first_clinic OR score IS DISTINCT FROM first_score)::INTEGER AS differs
FROM stress_scores
JOIN first_screen USING (mrn)
WHERE score IS NOT NULL AND created_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY mrn ORDER BY created_ts, visit_number NULLS FIRST, score, clinic NULLS FIRST
) = 1
