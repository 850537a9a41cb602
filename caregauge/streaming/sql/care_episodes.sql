-- Each patient's visits, split wherever more than 45 days pass.
WITH marked AS (
    SELECT *, admit_ts > lag(admit_ts) OVER (PARTITION BY patient_id ORDER BY admit_ts) + INTERVAL 1080 HOUR AS opens
    FROM (SELECT DISTINCT visit_id, patient_id, admit_ts FROM eligible_visits)
    WHERE patient_id IS NOT NULL AND admit_ts IS NOT NULL
)
SELECT patient_id, min(admit_ts) AS first_admit_ts, max(admit_ts) AS last_admit_ts, count(*) AS visit_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY patient_id ORDER BY admit_ts) AS episode FROM marked)
GROUP BY patient_id, episode
