-- Eligible visits and patients per clinic and day.
SELECT
    location_id, admit_ts::DATE AS admit_date, count(DISTINCT visit_id) AS visit_count,
    count(DISTINCT patient_id) AS patients
FROM eligible_visits
WHERE admit_ts IS NOT NULL
GROUP BY ALL
