-- Each clinic's patients by the band of their first score.
SELECT
    first_clinic, count(*) AS patients,
    count(*) FILTER (band_0_4 = 1) AS patients_0_4,
    count(*) FILTER (band_5_8 = 1) AS patients_5_8,
    count(*) FILTER (band_9_10 = 1) AS patients_9_10,
    patients - patients_0_4 - patients_5_8 - patients_9_10 AS unbanded,
    avg(score_number) FILTER (score_number BETWEEN 0 AND 10) AS mean_score,
    median(score_number) FILTER (score_number BETWEEN 0 AND 10) AS median_score
FROM score_bands
WHERE first_score IS NOT NULL
GROUP BY first_clinic
