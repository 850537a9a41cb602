-- The visits that count as done under each rule.
SELECT
    current_location, count(*) AS visit_count,
    count(*) FILTER (scored = 1) AS own_score,
    count(*) FILTER (completed = 1) AS completed_live,
    count(*) FILTER (1 IN (completed, attested, declined)) AS completed_broad,
    count(*) FILTER (screened = 1) AS screened_visits,
    count(*) FILTER (completed = 1 AND scored = 0) AS completed_unscored,
    count(*) FILTER (completed = 0 AND scored = 1) AS scored_not_completed
FROM visit_compliance
GROUP BY current_location
