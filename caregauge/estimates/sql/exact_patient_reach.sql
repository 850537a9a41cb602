-- The true numbers of patients seen and scored.
SELECT
    location_id, admit_month, count(*) AS visit_count, count(DISTINCT patient_id) AS patients_seen,
    count(DISTINCT patient_id) FILTER (score IS NOT NULL) AS patients_scored
FROM (SELECT *, date_trunc('month', admit_ts)::DATE AS admit_month FROM visit_summary)
GROUP BY CUBE (location_id, admit_month)
HAVING count(*) > 0
