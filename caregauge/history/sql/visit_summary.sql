-- One row per eligible visit, with its own answers.
WITH outcomes AS (
    SELECT
        visit_id,
        max(number) FILTER (item = 'score' AND number BETWEEN 0 AND 10) AS score,
        max(yes_no) FILTER (item = 'attested') AS highest_attestation,
        count(*) FILTER (item = 'declined' AND yes_no = 1) AS refusals
    FROM answers_by_name
    JOIN value_readings USING (value)
    GROUP BY visit_id
)
SELECT DISTINCT
    visit_id, patient_id, location_id, provider_name, care_level_code, admit_ts, score,
    CASE WHEN score <= 4 THEN '0-4' WHEN score <= 8 THEN '5-8' WHEN score <= 10 THEN '9-10' END AS band,
    if(highest_attestation = 1, 1, 0) AS attested,
    if(refusals > 0, 1, 0) AS declined
FROM eligible_visits
LEFT JOIN outcomes USING (visit_id)
WHERE patient_id IS NOT NULL AND admit_ts IS NOT NULL
