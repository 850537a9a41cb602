-- Frequent sets of problems, grown one label at a time.
WITH RECURSIVE grown AS (
    SELECT visit_id, []::VARCHAR[] AS labels, count(*) OVER () AS base, count(*) OVER () AS visits
    FROM (SELECT DISTINCT visit_id FROM visit_problems)
    UNION ALL
    SELECT visit_id, list_append(labels, label), base, count(*) OVER (PARTITION BY labels, label) AS having_all
    FROM grown
    JOIN visit_problems USING (visit_id)
    WHERE label > coalesce(labels[-1], '')
    QUALIFY having_all >= 5 AND having_all * 50 >= base
)
SELECT DISTINCT
    array_to_string(labels, '|') AS label_set, len(labels)::INTEGER AS set_size, visits AS visit_count,
    visits / base AS support
FROM grown
WHERE len(labels) > 0
