-- Entries with the name of their item.
SELECT e.*, i.item_name AS item
FROM observation_entries e
JOIN observation_items i USING (item_id)
