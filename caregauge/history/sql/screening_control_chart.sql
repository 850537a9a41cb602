-- Each clinic's weekly share of scored visits, with the limits of a p' chart.
WITH weekly AS (
    SELECT
        location_id, date_trunc('week', admit_ts)::DATE AS week_start, count(*) AS visit_count,
        count(score) AS scored_visits, scored_visits / visit_count AS scored_rate,
        (SELECT count(score) / count(*) FROM visit_summary o WHERE o.location_id = v.location_id) AS centre
    FROM visit_summary v
    GROUP BY location_id, week_start
), standardized AS (
    SELECT *, sqrt(centre * (1 - centre) / visit_count) AS sd, if(sd = 0, 0, (scored_rate - centre) / sd) AS z
    FROM weekly
), scales AS (
    SELECT location_id, coalesce(avg(step) / 1.128, 1) AS scale
    FROM (SELECT *, abs(z - lag(z) OVER (PARTITION BY location_id ORDER BY week_start)) AS step FROM standardized)
    GROUP BY location_id
)
SELECT
    s.* EXCLUDE (sd, z),
    greatest(centre - 3 * sd * scale, 0) AS lower_limit,
    least(centre + 3 * sd * scale, 1) AS upper_limit,
    CASE WHEN scored_rate > upper_limit THEN 1 WHEN scored_rate < lower_limit THEN -1 ELSE 0 END AS signal
FROM standardized s
JOIN scales USING (location_id)
