-- The labels that occur under each checklist.
WITH used AS (
    SELECT
        item, lower(rtrim(value, ' ')) AS label, count(*) AS value_rows, count(DISTINCT value) AS spellings,
        count(DISTINCT patient_id) AS patients
    FROM list_values
    JOIN (SELECT DISTINCT entry_id, item FROM item_entries) USING (entry_id)
    WHERE item IN ('practical', 'family', 'emotional', 'physical')
    GROUP BY ALL
)
SELECT used.*, (category IS NOT NULL)::INTEGER AS listed
FROM used
LEFT JOIN listed_problems USING (item, label)
