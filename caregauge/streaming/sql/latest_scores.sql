-- Each patient's latest and highest score.
SELECT
    patient_id, max(created_ts) AS latest_ts, arg_max(score, created_ts) AS latest_score,
    latest_ts::DATE + 45 AS valid_until, max(score) AS highest_score
FROM arrived_scores
GROUP BY patient_id
