-- Runs of three or more visits without a score.
WITH placed AS (
    SELECT *, count(score) OVER in_order AS scores_before, lead(visit_id) OVER in_order IS NULL AS is_last
    FROM visit_summary
    WINDOW in_order AS (PARTITION BY patient_id ORDER BY admit_ts, visit_id)
)
SELECT
    first(visit_id ORDER BY admit_ts, visit_id) AS first_visit_id, patient_id,
    min(admit_ts) AS first_admit_ts, max(admit_ts) AS last_admit_ts, count(*) AS visit_count,
    count(*) FILTER (declined = 1) AS declined_visits, count(*) FILTER (attested = 1) AS attested_visits,
    max(is_last)::INTEGER AS still_open
FROM placed
WHERE score IS NULL
GROUP BY patient_id, scores_before
HAVING visit_count >= 3
