-- All charting lags of each clinic and document name, in minutes.
SELECT
    location_id, lower(rtrim(document_name, ' ')) AS document_name,
    list((epoch_us(created_ts) - epoch_us(admit_ts)) / 60e6) AS minutes
FROM (SELECT DISTINCT * FROM clinical_documents)
JOIN (SELECT DISTINCT * FROM visits) USING (visit_id)
JOIN audited_clinics USING (location_id)
WHERE created_ts IS NOT NULL AND admit_ts IS NOT NULL
GROUP BY ALL
