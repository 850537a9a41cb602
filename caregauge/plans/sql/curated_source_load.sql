-- What becomes of the rows of the five growing tables.
WITH admitted AS (
    SELECT visit_id, patient_id AS owner, count(*) AS copies, 'loaded' AS outcome FROM visits GROUP BY ALL
), filed AS (
    SELECT
        document_id, owner, count(*) AS copies,
        CASE WHEN v.visit_id IS NULL THEN 'no_parent' WHEN patient_id = owner THEN 'loaded' ELSE 'wrong_patient' END AS fate
    FROM clinical_documents d LEFT JOIN admitted v ON d.visit_id = v.visit_id
    GROUP BY ALL
), entered AS (
    SELECT entry_id, observation_id, owner, count(*) AS copies, coalesce(fate, 'no_parent') AS outcome
    FROM observation_entries e LEFT JOIN filed d ON e.document_id = d.document_id AND fate = 'loaded'
    GROUP BY ALL
), picked AS (
    SELECT
        v.*, count(*) AS copies,
        CASE WHEN outcome IS NULL THEN 'no_parent' WHEN patient_id = owner THEN 'loaded' ELSE 'wrong_patient' END AS fate
    FROM list_values v LEFT JOIN entered e ON v.entry_id = e.entry_id AND outcome = 'loaded'
    GROUP BY ALL
), written AS (
    SELECT
        count(*) AS copies,
        if(observation_id IN (SELECT observation_id FROM entered WHERE outcome = 'loaded'), 'loaded', 'no_parent') AS outcome
    FROM text_observations
    GROUP BY observation_id
), with_ids AS (
    SELECT 'visits' AS table_name, outcome, copies FROM admitted
    UNION ALL SELECT 'clinical_documents', fate, copies FROM filed
    UNION ALL SELECT 'observation_entries', outcome, copies FROM entered
    UNION ALL SELECT 'text_observations', outcome, copies FROM written
), different AS (
    SELECT table_name, outcome, 1 AS copies FROM with_ids
    UNION ALL SELECT table_name, 'repeat', copies - 1 FROM with_ids WHERE copies > 1
    UNION ALL SELECT 'list_values', fate, copies FROM picked
), expected AS (
    SELECT table_name, unnest(['repeat', 'no_parent', 'wrong_patient', 'loaded']) AS outcome
    FROM unnest(['visits', 'clinical_documents', 'observation_entries', 'list_values', 'text_observations']) t(table_name)
)
SELECT table_name, outcome, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_rows
FROM expected LEFT JOIN different USING (table_name, outcome)
GROUP BY table_name, outcome
