-- The scores in the lookback windows of each patient's visits.
SELECT mrn, count(value) AS lookback_count
FROM lookback_pairs
GROUP BY mrn
