-- Days with an acute admission per 1,000 followed days, by clinic and severity band.
WITH reached AS (
    SELECT *, admit_ts::DATE + unnest(range(1, 46))::INT AS followed FROM visit_summary
), days AS (
    SELECT
        patient_id, followed,
        last(location_id ORDER BY admit_ts, visit_id) AS location_id,
        coalesce(last(band ORDER BY admit_ts, visit_id) FILTER (score IS NOT NULL), 'unscored') AS band
    FROM reached
    WHERE followed <= (SELECT max(admit_ts)::DATE FROM visits)
    GROUP BY patient_id, followed
), admissions AS (
    SELECT DISTINCT patient_id, admit_ts::DATE AS followed, true AS acute
    FROM visits
    WHERE lower(rtrim(type_code, ' ')) IN ('emergency', 'inpatient') AND lower(rtrim(visit_status, ' ')) <> 'can'
), rates AS (
    SELECT
        location_id, band, count(DISTINCT patient_id) AS patients, count(*) AS patient_days, count(acute) AS acute_days,
        1000 * count(acute) / count(*) AS acute_rate
    FROM days LEFT JOIN admissions USING (patient_id, followed)
    GROUP BY location_id, band
)
SELECT r.*, r.acute_rate / nullif(lowest.acute_rate, 0) AS rate_ratio
FROM rates r LEFT JOIN rates lowest ON lowest.location_id = r.location_id AND lowest.band = '0-4'
