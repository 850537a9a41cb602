-- The cohort's scores and yes/no answers that are no numbers.
SELECT DISTINCT visit_id, mrn, visit_number, admit_ts, item, value
FROM visit_cohort
JOIN answers_by_name USING (visit_id)
JOIN value_readings USING (value)
WHERE (item = 'score' AND number IS NULL) OR (item IN ('attested', 'declined') AND yes_no IS NULL)
