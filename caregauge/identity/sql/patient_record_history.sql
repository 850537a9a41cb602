-- The versions of each patient's record number, name and chart.
WITH filled AS (
    SELECT
        patient_id, admit_ts, visit_id,
        last_value(mrn IGNORE NULLS) OVER in_order AS mrn,
        last_value(patient_name IGNORE NULLS) OVER in_order AS patient_name,
        last_value(chart_id IGNORE NULLS) OVER in_order AS chart_id
    FROM (SELECT DISTINCT * FROM visits WHERE patient_id IS NOT NULL AND admit_ts IS NOT NULL)
    WINDOW in_order AS (PARTITION BY patient_id ORDER BY admit_ts, visit_id)
), compared AS (
    SELECT *, [mrn, lower(rtrim(patient_name, ' ')), chart_id::VARCHAR] AS record FROM filled
), marked AS (
    SELECT *, record IS DISTINCT FROM (lag(record) OVER (PARTITION BY patient_id ORDER BY admit_ts, visit_id)) AS opens
    FROM compared
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY patient_id ORDER BY admit_ts, visit_id))::INT AS version FROM marked
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY patient_id, version) AS visit_count FROM numbered
)
SELECT
    patient_id, version, mrn, patient_name, chart_id, admit_ts AS valid_from,
    lead(admit_ts) OVER (PARTITION BY patient_id ORDER BY version) AS valid_to, visit_count
FROM counted
WHERE opens
