-- Each clinic's providers by their share of missed screens.
SELECT
    *,
    sum(missed_visits) OVER clinic / sum(visit_count) OVER clinic AS clinic_rate,
    rank() OVER (clinic ORDER BY missed_rate DESC) AS missed_rank
FROM (
    SELECT
        current_location, provider_name, count(*) AS visit_count, count(*) FILTER (screened = 0) AS missed_visits,
        missed_visits / visit_count AS missed_rate
    FROM visit_compliance
    GROUP BY current_location, provider_name
)
WINDOW clinic AS (PARTITION BY current_location)
