-- Every answer of every cohort row.
SELECT
    patient_name, mrn, visit_number, clinic, specialty, document_name, created_ts, item, value, yes_no,
    coalesce(lower(rtrim(value, ' ')), '') AS label
FROM visit_cohort
JOIN (SELECT * FROM answers_by_name UNION ALL SELECT * FROM answers_by_chart) USING (visit_id)
LEFT JOIN value_readings USING (value)
