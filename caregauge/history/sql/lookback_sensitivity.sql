-- Coverage under each length of lookback.
SELECT
    location_id, lookback_days, count(*) AS visit_count, count(*) FILTER (covered) AS covered_visits,
    covered_visits / visit_count AS covered_rate
FROM (
    SELECT
        *,
        EXISTS (
            FROM visit_summary h
            WHERE h.patient_id = v.patient_id AND h.score IS NOT NULL
              AND h.admit_ts BETWEEN v.admit_ts::DATE - lookback_days AND v.admit_ts::DATE + 1
        ) AS covered
    FROM (SELECT *, unnest([0, 14, 30, 45, 60, 90]) AS lookback_days FROM visit_summary) v
)
GROUP BY location_id, lookback_days
