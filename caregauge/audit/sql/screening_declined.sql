-- The different answers on declining per visit.
SELECT DISTINCT patient_name, mrn, visit_number, clinic, specialty, yes_no AS declined
FROM cohort_answers
WHERE item = 'declined'
