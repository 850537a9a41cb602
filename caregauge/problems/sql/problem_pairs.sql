-- Every two problems that share a visit.
WITH ticked AS (SELECT visit_id, label, count(*) OVER (PARTITION BY label) AS visits FROM visit_problems)
SELECT
    a.label AS label_a, b.label AS label_b, a.visits AS visits_a, b.visits AS visits_b, count(*) AS visits_both,
    count(*) * (SELECT count(DISTINCT visit_id) FROM ticked) / (visits_a * visits_b) AS lift,
    visits_both / (visits_a + visits_b - visits_both) AS jaccard
FROM ticked a
JOIN ticked b ON a.visit_id = b.visit_id AND a.label < b.label
GROUP BY label_a, label_b, visits_a, visits_b
