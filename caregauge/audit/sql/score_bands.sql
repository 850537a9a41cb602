-- The severity band of each patient's first score.
SELECT
    mrn, first_clinic, first_score, number AS score_number,
    (number BETWEEN 0 AND 4)::INTEGER AS band_0_4,
    (number BETWEEN 5 AND 8)::INTEGER AS band_5_8,
    (number BETWEEN 9 AND 10)::INTEGER AS band_9_10
FROM first_screen
LEFT JOIN value_readings ON value = first_score
