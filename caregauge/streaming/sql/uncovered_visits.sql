-- The visits that no screen covers.
SELECT v.visit_id, v.patient_id, v.location_id, provider_name, v.admit_ts
FROM visit_summary v
JOIN visit_lookback USING (visit_id)
WHERE covered = 0
