-- Every picked value on a clinic record.
SELECT visit_id, patient_id, admit_ts, document_id, entry_id, item, value, created_ts
FROM list_values
JOIN (SELECT DISTINCT visit_id, patient_id, document_id, entry_id, item FROM answers_by_name)
    USING (entry_id, patient_id)
JOIN (SELECT DISTINCT visit_id, admit_ts FROM visits) USING (visit_id)
