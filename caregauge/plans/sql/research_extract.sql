-- Each eligible visit under its patient's pseudonym.
WITH secret AS (
    SELECT [if(place <= 12, ascii('sample-study'[place]), 0) FOR place IN range(1, 65)] AS bytes
), pads AS (
    SELECT
        unhex(array_to_string([printf('%02x', xor(byte, 54)) FOR byte IN bytes], '')) AS inner_key,
        unhex(array_to_string([printf('%02x', xor(byte, 92)) FOR byte IN bytes], '')) AS outer_key
    FROM secret
), ticked AS (
    SELECT visit_id, string_agg(DISTINCT label, '|' ORDER BY label) AS problems FROM visit_problems GROUP BY visit_id
), answered AS (
    SELECT visit_id, string_agg(item, '|' ORDER BY item) AS checklists
    FROM (SELECT visit_id, item FROM answers_by_name UNION SELECT visit_id, item FROM answers_by_chart)
    WHERE item IN ('emotional', 'family', 'physical', 'practical')
    GROUP BY visit_id
)
SELECT
    sha256(outer_key || unhex(sha256(inner_key || encode(patient_id::VARCHAR)))) AS subject_key,
    row_number() OVER in_order AS visit_order,
    (admit_ts::DATE - (min(admit_ts) OVER in_order)::DATE)::INT AS study_day,
    care_level_code, score, attested, declined,
    coalesce(problems, '') AS problems, coalesce(checklists, '') AS answered_checklists
FROM visit_summary
LEFT JOIN ticked USING (visit_id)
LEFT JOIN answered USING (visit_id), pads
WINDOW in_order AS (PARTITION BY patient_id ORDER BY admit_ts, visit_id)
