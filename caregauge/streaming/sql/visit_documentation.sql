-- Whether each eligible visit got its clinic record, and when.
SELECT
    v.visit_id, location_id, admit_ts, count(DISTINCT document_id) AS record_count, min(created_ts) AS first_record_ts,
    CASE
        WHEN record_count = 0 THEN 'missing' WHEN first_record_ts <= admit_ts::DATE + 1 THEN 'on_time' ELSE 'late'
    END AS status
FROM eligible_visits v
LEFT JOIN clinical_documents d
    ON d.visit_id = v.visit_id AND d.patient_id = v.patient_id
    AND lower(rtrim(document_name, ' ')) = 'oncology clinic record'
WHERE admit_ts IS NOT NULL
GROUP BY v.visit_id, location_id, admit_ts
