-- The five most frequent problems per clinic and band.
SELECT
    v.location_id, band,
    (row_number() OVER (PARTITION BY v.location_id, band ORDER BY count(*) DESC, label))::INTEGER AS label_rank,
    label, count(*) AS visit_count, band_visits, count(*) / band_visits AS visit_share
FROM (SELECT *, count(*) OVER (PARTITION BY location_id, band) AS band_visits FROM visit_summary) v
JOIN visit_problems USING (visit_id)
WHERE band IS NOT NULL
GROUP BY v.location_id, band, band_visits, label
QUALIFY label_rank <= 5
