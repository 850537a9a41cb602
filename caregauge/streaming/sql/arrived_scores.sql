-- The highest valid score per patient and instant.
SELECT patient_id, created_ts, max(number) AS score
FROM arrived_answers
JOIN value_readings USING (value)
WHERE item = 'score' AND number BETWEEN 0 AND 10 AND created_ts IS NOT NULL
GROUP BY ALL
