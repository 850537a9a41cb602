-- Documents with the same set of answers as an earlier one of their visit and patient.
WITH contents AS (
    SELECT document_id, list_sort(list(DISTINCT {'item': item_id, 'value': lower(rtrim(value, ' '))})) AS content
    FROM observation_entries
    JOIN list_values USING (entry_id)
    WHERE item_id IS NOT NULL AND value IS NOT NULL
    GROUP BY document_id
)
SELECT
    document_id, visit_id, patient_id,
    first_value(document_id) OVER (
        PARTITION BY visit_id, patient_id, content ORDER BY created_ts NULLS LAST, document_id
    ) AS original_id,
    len(content) AS answers
FROM (SELECT DISTINCT * FROM clinical_documents)
JOIN contents USING (document_id)
WHERE visit_id IS NOT NULL AND patient_id IS NOT NULL
QUALIFY document_id <> original_id
