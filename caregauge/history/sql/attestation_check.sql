-- Attested visits without an earlier score in the lookback.
SELECT
    location_id, provider_name, count(*) AS attested_visits, count(*) FILTER (NOT supported) AS unsupported_visits,
    count(DISTINCT patient_id) FILTER (NOT supported) AS unsupported_patients,
    unsupported_visits / attested_visits AS unsupported_rate
FROM (
    SELECT
        *,
        EXISTS (
            FROM visit_summary h
            WHERE h.patient_id = v.patient_id AND h.score IS NOT NULL
              AND h.admit_ts >= v.admit_ts::DATE - 45 AND h.admit_ts < v.admit_ts
        ) AS supported
    FROM visit_summary v
    WHERE attested = 1
)
GROUP BY location_id, provider_name
