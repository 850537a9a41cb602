-- The different scores per visit and document time.
SELECT DISTINCT patient_name, mrn, visit_number, clinic, specialty, document_name, created_ts, value AS score
FROM cohort_answers
WHERE item = 'score'
