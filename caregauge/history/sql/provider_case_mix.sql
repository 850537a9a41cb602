-- Each provider's scored visits against those expected of their clinics and care levels.
SELECT
    provider_name, count(*) AS visit_count, count(score) AS scored_visits, sum(usual) AS expected_visits,
    scored_visits / nullif(expected_visits, 0) AS scored_ratio,
    (scored_visits - expected_visits) / nullif(sqrt(sum(usual * (1 - usual))), 0) AS z_score,
    CASE WHEN z_score > 3 THEN 1 WHEN z_score < -3 THEN -1 ELSE 0 END AS signal
FROM (
    SELECT *, avg((score IS NOT NULL)::INTEGER) OVER (PARTITION BY location_id, care_level_code) AS usual
    FROM visit_summary
)
GROUP BY provider_name
