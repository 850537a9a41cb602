-- The Kaplan-Meier curve of days until the first score.
WITH durations AS (
    SELECT
        first(location_id ORDER BY admit_ts, visit_id) AS location_id,
        count(score) > 0 AS was_scored,
        coalesce(min(admit_ts) FILTER (score IS NOT NULL), max(admit_ts))::DATE - min(admit_ts)::DATE AS days
    FROM visit_summary
    GROUP BY patient_id
), steps AS (
    SELECT
        location_id, days::INTEGER AS elapsed_days,
        (SELECT count(*) FROM durations o WHERE o.location_id = d.location_id AND o.days >= d.days) AS at_risk,
        count(*) FILTER (was_scored) AS scored, count(*) FILTER (NOT was_scored) AS censored
    FROM durations d
    GROUP BY location_id, days
)
SELECT *, product(1 - scored / at_risk) OVER (PARTITION BY location_id ORDER BY elapsed_days) AS unscored_share
FROM steps
