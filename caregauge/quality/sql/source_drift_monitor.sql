-- Each month's mix of values against that of the three months before it.
WITH v AS (SELECT DISTINCT * FROM visits), d AS (SELECT DISTINCT * FROM clinical_documents), watched AS (
    SELECT 'visits' AS table_name, 'location_id' AS column_name, admit_ts AS time, location_id::VARCHAR AS text FROM v
    UNION ALL SELECT 'visits', 'type_code', admit_ts, type_code FROM v
    UNION ALL SELECT 'visits', 'visit_status', admit_ts, visit_status FROM v
    UNION ALL SELECT 'visits', 'arc_type', admit_ts, arc_type::VARCHAR FROM v
    UNION ALL SELECT 'clinical_documents', 'document_name', created_ts, document_name FROM d
    UNION ALL SELECT 'clinical_documents', 'arc_type', created_ts, arc_type::VARCHAR FROM d
    UNION ALL SELECT 'observation_entries', 'item_id', created_ts, item_id::VARCHAR
    FROM (SELECT DISTINCT * FROM observation_entries) JOIN d USING (document_id)
), dated AS (
    SELECT table_name, column_name, date_trunc('month', time)::DATE AS own_month, lower(rtrim(text, ' ')) AS value
    FROM watched
    WHERE time IS NOT NULL
), calendar AS (
    SELECT table_name, unnest(generate_series(min(own_month), max(own_month), INTERVAL 1 MONTH)[2:])::DATE AS source_month
    FROM dated
    GROUP BY table_name
), sides AS (
    SELECT
        table_name, column_name, source_month, value,
        count(*) FILTER (own_month = source_month) AS here, count(*) FILTER (own_month < source_month) AS earlier
    FROM calendar JOIN dated USING (table_name)
    WHERE own_month BETWEEN source_month - INTERVAL 3 MONTH AND source_month
    GROUP BY ALL
), totalled AS (
    SELECT *, (sum(here) OVER whole)::BIGINT AS row_count, (sum(earlier) OVER whole)::BIGINT AS baseline_rows
    FROM sides
    WINDOW whole AS (PARTITION BY table_name, column_name, source_month)
), compared AS (
    SELECT
        table_name, column_name, source_month, row_count, baseline_rows,
        count(*) FILTER (earlier = 0) AS new_values, count(*) FILTER (here = 0) AS lost_values,
        sum(abs(here * baseline_rows - earlier * row_count)) AS apart
    FROM totalled
    GROUP BY ALL
)
SELECT
    * EXCLUDE (apart),
    apart / nullif(2 * row_count * baseline_rows, 0) AS distance,
    if(distance IS NULL OR 5 * apart > row_count * baseline_rows, 1, 0) AS drifted
FROM compared
