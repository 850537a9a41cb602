-- The highest attestation per visit.
SELECT patient_name, mrn, visit_number, clinic, specialty, max(yes_no) AS attested
FROM cohort_answers
WHERE item = 'attested'
GROUP BY ALL
