-- The visits at which a screen was required, found one after the other.
WITH RECURSIVE required AS (
    SELECT patient_id, 1 AS screen_number, min(admit_ts::DATE) AS day FROM visit_summary GROUP BY patient_id
    UNION ALL
    SELECT r.patient_id, r.screen_number + 1, min(v.admit_ts::DATE)
    FROM required r
    JOIN visit_summary v ON v.patient_id = r.patient_id AND v.admit_ts::DATE > r.day + 45
    GROUP BY r.patient_id, r.screen_number
)
SELECT
    first(visit_id ORDER BY admit_ts, visit_id) AS visit_id, r.patient_id, min(admit_ts) AS admit_ts, screen_number,
    first(score IS NOT NULL ORDER BY admit_ts, visit_id)::INTEGER AS scored,
    count(*) AS covered_visits, count(score) AS recorded_scores
FROM required r
JOIN visit_summary v ON v.patient_id = r.patient_id AND v.admit_ts::DATE BETWEEN r.day AND r.day + 45
GROUP BY r.patient_id, screen_number
