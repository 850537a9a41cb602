-- Screens per patient in the period.
SELECT mrn, count(score) AS period_count
FROM stress_scores
GROUP BY mrn
ORDER BY period_count DESC
