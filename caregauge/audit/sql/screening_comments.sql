-- The different comments per visit and document time.
SELECT DISTINCT patient_name, mrn, visit_number, clinic, specialty, document_name, created_ts, value AS comment_text
FROM cohort_answers
WHERE item = 'comment'
