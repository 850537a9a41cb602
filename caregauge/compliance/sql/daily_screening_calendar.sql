-- Visits and misses per clinic on every date of the period.
WITH calendar AS (
    SELECT
        current_location,
        unnest((SELECT range(opens, closes, INTERVAL 1 DAY) FROM audit_period))::DATE AS calendar_date
    FROM (SELECT DISTINCT current_location FROM visit_compliance)
), counted AS (
    SELECT
        calendar_date, c.current_location, count(screened) AS visit_count,
        count(*) FILTER (screened = 0) AS missed_visits
    FROM calendar c
    LEFT JOIN visit_compliance v
        ON v.current_location IS NOT DISTINCT FROM c.current_location AND v.admit_ts::DATE = calendar_date
    GROUP BY ALL
)
SELECT *, sum(missed_visits) OVER week / nullif(sum(visit_count) OVER week, 0) AS missed_rate_7d
FROM counted
WINDOW week AS (PARTITION BY current_location ORDER BY calendar_date ROWS 6 PRECEDING)
