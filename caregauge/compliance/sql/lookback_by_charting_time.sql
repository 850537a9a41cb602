-- The lookback count, and its part that was also charted inside the window.
SELECT
    mrn, count(value) AS lookback_count,
    count(value) FILTER (created_ts BETWEEN admit_date - 45 AND admit_date + 1) AS charted_count
FROM lookback_pairs
GROUP BY mrn
