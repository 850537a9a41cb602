-- Each different picked value, read as a number and as a yes/no answer.
SELECT
    value,
    CASE
        WHEN trim(value, ' ') = '' THEN 0
        WHEN regexp_full_match(value, ' *[+-]?[0-9]+ *') THEN try_cast(value AS INTEGER)
    END AS number,
    CASE lower(rtrim(value, ' ')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 ELSE number END AS yes_no
FROM (SELECT DISTINCT value FROM list_values)
