-- Each patient id with the lowest id that a chain of shared record numbers reaches.
WITH RECURSIVE records AS (
    SELECT DISTINCT patient_id, if(trim(mrn, ' ') = '', NULL, mrn) AS mrn FROM visits WHERE patient_id IS NOT NULL
), reaches AS (
    SELECT patient_id, patient_id AS other FROM records
    UNION
    SELECT r.patient_id, b.patient_id
    FROM reaches r
    JOIN records a ON a.patient_id = r.other
    JOIN records b ON b.mrn = a.mrn
)
SELECT
    r.patient_id, min(other) AS person_id, count(DISTINCT other) AS person_patients, count(DISTINCT mrn) AS person_mrns
FROM reaches r
JOIN records ON records.patient_id = other
GROUP BY r.patient_id
