-- Identifiers with more than one partner.
SELECT
    kind, identifier, count(DISTINCT partner) AS partners, count(DISTINCT visit_id) AS visit_count,
    min(admit_ts) AS first_admit_ts, max(admit_ts) AS last_admit_ts
FROM (
    SELECT 'mrn' AS kind, mrn AS identifier, patient_id::VARCHAR AS partner, visit_id, admit_ts FROM visits
    UNION ALL
    SELECT 'patient_id', patient_id::VARCHAR, mrn, visit_id, admit_ts FROM visits
    UNION ALL
    SELECT 'visit_number', visit_number, visit_id::VARCHAR, visit_id, admit_ts FROM visits
)
WHERE identifier IS NOT NULL
GROUP BY kind, identifier
HAVING partners > 1
