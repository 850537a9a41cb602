-- The patients who are due for a screen on 2016-01-01.
WITH earlier AS (
    SELECT *, max(admit_ts::DATE) FILTER (score IS NOT NULL) OVER (PARTITION BY patient_id) AS last_score_date
    FROM visit_summary
    WHERE admit_ts < DATE '2016-01-01'
)
SELECT
    patient_id, last_score_date, (DATE '2016-01-01' - last_score_date - 45)::INTEGER AS days_overdue,
    max(admit_ts) AS last_admit_ts,
    last(location_id ORDER BY admit_ts, visit_id) AS last_location_id,
    count(*) FILTER (last_score_date IS NULL OR admit_ts::DATE > last_score_date) AS visits_since
FROM earlier
GROUP BY patient_id, last_score_date
HAVING last_score_date IS NULL OR days_overdue > 0
