-- Each eligible visit with its clinic, its specialty and the patient's record as it then stood.
SELECT
    s.visit_id,
    s.admit_ts::DATE AS admit_date,
    s.location_id,
    (SELECT min(display_name) FROM location_labels l WHERE l.location_id = s.location_id) AS clinic,
    s.provider_name,
    (SELECT min(x.specialty) FROM service_specialties x WHERE x.service_id = v.service_id) AS specialty,
    s.patient_id,
    h.version AS patient_version,
    h.mrn,
    latest.mrn AS current_mrn,
    s.score,
    s.attested,
    s.declined,
    (SELECT count(*) FROM visit_problems p WHERE p.visit_id = s.visit_id)::INT AS problem_count
FROM visit_summary s
JOIN (SELECT DISTINCT visit_id, service_id FROM visits) v ON v.visit_id = s.visit_id
JOIN patient_record_history h ON h.patient_id = s.patient_id AND h.valid_from <= s.admit_ts
JOIN patient_record_history latest ON latest.patient_id = s.patient_id AND latest.valid_to IS NULL
QUALIFY h.version = max(h.version) OVER (PARTITION BY s.visit_id)
