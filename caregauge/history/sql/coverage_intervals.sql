-- Runs of consecutive dates that a score covers.
WITH covered AS (
    SELECT patient_id, admit_ts::DATE + age::INTEGER AS day, count(*) FILTER (age = 0) AS screens
    FROM (SELECT *, unnest(range(46)) AS age FROM visit_summary WHERE score IS NOT NULL)
    GROUP BY ALL
), stretches AS (
    SELECT patient_id, min(day) AS covered_from, max(day) AS covered_to, sum(screens)::BIGINT AS screens
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY patient_id ORDER BY day))::INTEGER AS run FROM covered)
    GROUP BY patient_id, run
)
SELECT *, (covered_from - lag(covered_to) OVER (PARTITION BY patient_id ORDER BY covered_from) - 1)::INTEGER AS gap_days
FROM stretches
