-- How each repeatedly screened patient's score develops. The slope comes from exact sums.
SELECT
    patient_id, count(*) AS screens,
    first(score ORDER BY admit_ts, visit_id) AS first_score, last(score ORDER BY admit_ts, visit_id) AS last_score,
    max(score) AS highest_score, avg(score) AS mean_score, max(score - score_before) AS largest_step,
    30 * (screens * sum(day * score) - sum(day) * sum(score))
        / nullif(screens * sum(day * day) - sum(day) * sum(day), 0) AS slope_per_30_days
FROM (SELECT *, admit_ts::DATE - DATE '1970-01-01' AS day FROM screen_sequence)
GROUP BY patient_id
HAVING screens > 1
