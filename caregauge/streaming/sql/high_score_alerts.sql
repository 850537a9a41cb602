-- Severe scores that follow no other within 45 days.
SELECT
    patient_id, created_ts AS alert_ts, score,
    lag(created_ts) OVER (PARTITION BY patient_id ORDER BY created_ts) AS previous_high_ts
FROM arrived_scores
WHERE score >= 9
QUALIFY previous_high_ts IS NULL OR previous_high_ts < created_ts - INTERVAL 1080 HOUR
