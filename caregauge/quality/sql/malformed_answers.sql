-- Scores and yes/no answers that are blank, no number or out of range.
SELECT
    v.*, item,
    CASE
        WHEN trim(value, ' ') = '' THEN 'blank'
        WHEN if(item = 'score', number, yes_no) IS NULL THEN 'not_a_number'
        WHEN yes_no NOT BETWEEN 0 AND if(item = 'score', 10, 1) THEN 'out_of_range'
    END AS fault
FROM list_values v
JOIN (SELECT DISTINCT entry_id, item FROM item_entries) USING (entry_id)
JOIN value_readings USING (value)
WHERE item IN ('score', 'attested', 'declined') AND fault IS NOT NULL
