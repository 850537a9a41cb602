-- The words that make up at least 0.5% of the words in screening comments.
SELECT lower(word) AS term, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS total_terms
FROM (
    SELECT unnest(regexp_extract_all(value_text, '[A-Za-z]{4,}')) AS word
    FROM (SELECT DISTINCT * FROM text_observations)
    WHERE observation_id IN (SELECT observation_id FROM item_entries WHERE item = 'comment')
)
GROUP BY term
QUALIFY occurrences * 200 >= total_terms
