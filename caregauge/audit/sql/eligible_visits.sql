-- Outpatient visits at audited clinics that have a status and weren't cancelled.
SELECT *
FROM visits
WHERE location_id IN (SELECT location_id FROM audited_clinics)
  AND lower(rtrim(type_code, ' ')) = 'outpatient'
  AND lower(rtrim(visit_status, ' ')) <> 'can'
