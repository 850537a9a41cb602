-- Physical problems and comments on any document in the visit's own chart and archive.
WITH charted AS (
    SELECT visit_id, patient_id, document_id, document_name, created_ts, entry_id, item, observation_id
    FROM (SELECT * REPLACE (if(arc_type = 99, 0, arc_type) AS arc_type) FROM visits)
    JOIN clinical_documents USING (visit_id, patient_id, chart_id, arc_type)
    JOIN item_entries USING (document_id)
)
SELECT c.* EXCLUDE (observation_id), value
FROM charted c
JOIN list_values USING (entry_id, patient_id)
WHERE item = 'physical'
UNION ALL
SELECT c.* EXCLUDE (observation_id), value_text
FROM charted c
JOIN text_observations USING (observation_id)
WHERE item = 'comment'
