-- Every cohort row with every score answer of a visit in its lookback window.
SELECT c.mrn, c.admit_date, a.value, a.created_ts
FROM visit_cohort c
JOIN (SELECT DISTINCT visit_id, patient_id, admit_ts FROM eligible_visits) h
    ON h.patient_id = c.patient_id AND h.admit_ts BETWEEN c.admit_date - 45 AND c.admit_date + 1
JOIN answers_by_name a ON a.visit_id = h.visit_id
WHERE a.item = 'score'
