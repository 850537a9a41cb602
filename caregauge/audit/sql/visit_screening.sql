-- Each visit with every combination of the answers under its number, and its patient's history.
WITH checklists AS (
    SELECT 'practical' AS item, visit_number, concat_ws(',', *COLUMNS('^practical_')) AS cells FROM practical_problems
    UNION
    SELECT 'family', visit_number, concat_ws(',', *COLUMNS('^family_')) FROM family_problems
    UNION
    SELECT 'emotional', visit_number, concat_ws(',', *COLUMNS('^(emotional|spiritual)_')) FROM emotional_problems
    UNION
    SELECT 'physical', visit_number, concat_ws(',', *COLUMNS('^physical_')) FROM physical_problems
)
SELECT DISTINCT
    c.patient_name, c.mrn, c.visit_number, c.clinic, c.service, c.specialty, c.admit_ts, c.type_code,
    c.care_level_code, score, lookback_count,
    if(lookback_count > 0 OR 1 IN (attested, declined) OR score IS NOT NULL, 1, 0) AS screened,
    nullif(n.period_count, 0) AS period_count,
    concat_ws(
        ',',
        coalesce(practical.cells, repeat(',', 6)),
        coalesce(family.cells, repeat(',', 4)),
        coalesce(emotional.cells, repeat(',', 7)),
        coalesce(physical.cells, repeat(',', 23))
    ) AS problem_values,
    comment_text,
    (comment_text IS NOT NULL)::INTEGER AS commented,
    (commented = 1 AND NOT contains(problem_values, '1'))::INTEGER AS comment_without_problem,
    attested, declined, first_clinic, first_specialty, first_score
FROM visit_cohort c
LEFT JOIN stress_scores USING (visit_number)
LEFT JOIN attested_screen USING (visit_number)
LEFT JOIN screening_declined USING (visit_number)
LEFT JOIN screening_comments USING (visit_number)
LEFT JOIN (FROM checklists WHERE item = 'practical') practical USING (visit_number)
LEFT JOIN (FROM checklists WHERE item = 'family') family USING (visit_number)
LEFT JOIN (FROM checklists WHERE item = 'emotional') emotional USING (visit_number)
LEFT JOIN (FROM checklists WHERE item = 'physical') physical USING (visit_number)
LEFT JOIN lookback_screen_count l ON l.mrn = c.mrn
LEFT JOIN period_screen_count n ON n.mrn = c.mrn
LEFT JOIN first_screen f ON f.mrn = c.mrn AND f.first_clinic = c.clinic
