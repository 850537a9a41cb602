-- Answers to the items that count only on the clinic record.
SELECT visit_id, patient_id, document_id, document_name, d.created_ts, entry_id, item, value
FROM visits
JOIN clinical_documents d USING (visit_id, patient_id)
JOIN item_entries USING (document_id)
JOIN list_values USING (entry_id, patient_id)
WHERE lower(rtrim(document_name, ' ')) = 'oncology clinic record'
  AND item IN ('score', 'practical', 'family', 'emotional', 'attested', 'declined')
