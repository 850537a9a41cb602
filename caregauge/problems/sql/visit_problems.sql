-- The ticked problems of every eligible visit.
SELECT DISTINCT v.visit_id, label, category, v.patient_id, location_id, admit_ts, score
FROM visit_summary v
JOIN (SELECT * FROM answers_by_name UNION ALL SELECT * FROM answers_by_chart) a USING (visit_id)
JOIN listed_problems p ON p.item = a.item AND p.label = lower(rtrim(a.value, ' '))
