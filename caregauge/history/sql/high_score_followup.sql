-- What followed each score of 5 or more.
SELECT
    v.visit_id, v.patient_id, v.admit_ts, v.score, count(f.visit_id) AS followup_visits,
    first(f.score ORDER BY f.admit_ts, f.visit_id) FILTER (f.score IS NOT NULL) AS next_score,
    (min(f.admit_ts::DATE - v.admit_ts::DATE) FILTER (f.score IS NOT NULL))::INTEGER AS days_to_next,
    CASE
        WHEN next_score IS NOT NULL THEN 'rescreened' WHEN followup_visits > 0 THEN 'seen_unscored' ELSE 'not_seen'
    END AS outcome
FROM visit_summary v
LEFT JOIN visit_summary f ON f.patient_id = v.patient_id AND f.admit_ts::DATE - v.admit_ts::DATE BETWEEN 1 AND 45
WHERE v.score >= 5
GROUP BY v.visit_id, v.patient_id, v.admit_ts, v.score
