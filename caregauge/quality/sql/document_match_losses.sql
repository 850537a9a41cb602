-- Questionnaire entries by the matching rules that their document passes.
SELECT
    item,
    if(d.patient_id = v.patient_id, 1, 0) AS patient_match,
    if(lower(rtrim(document_name, ' ')) = 'oncology clinic record', 1, 0) AS name_match,
    if(d.chart_id = v.chart_id, 1, 0) AS chart_match,
    if(d.arc_type = if(v.arc_type = 99, 0, v.arc_type), 1, 0) AS archive_match,
    count(DISTINCT entry_id) AS entries,
    count(DISTINCT visit_id) AS visit_count
FROM item_entries
JOIN clinical_documents d USING (document_id)
JOIN visits v USING (visit_id)
WHERE item IN ('score', 'practical', 'family', 'emotional', 'physical', 'attested', 'declined', 'comment')
GROUP BY ALL
