-- How each problem fares from one screen to the next.
WITH changes AS (
    SELECT label, max(side = 1) AS was, max(side = 2) AS is_now
    FROM (
        SELECT visit_id AS pair, unnest([last_visit_id, visit_id]) AS member, unnest([1, 2]) AS side
        FROM screen_sequence
        WHERE last_visit_id IS NOT NULL
    )
    JOIN visit_problems ON visit_id = member
    GROUP BY pair, label
)
SELECT
    label, count(*) FILTER (was AND is_now) AS persisted, count(*) FILTER (NOT is_now) AS resolved,
    count(*) FILTER (NOT was) AS appeared, persisted / nullif(persisted + resolved, 0) AS persistence_rate
FROM changes
GROUP BY label
