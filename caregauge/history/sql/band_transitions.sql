-- Moves between severity bands.
SELECT
    band_before AS from_band, band AS to_band, count(*) AS transitions, count(DISTINCT patient_id) AS patients,
    count(*) / sum(count(*)) OVER (PARTITION BY band_before) AS from_share,
    avg(admit_ts::DATE - last_admit_ts::DATE) AS mean_days
FROM screen_sequence
WHERE last_visit_id IS NOT NULL
GROUP BY band_before, band
