-- Each visit with the patient's latest earlier score.
SELECT
    v.visit_id, v.patient_id, v.admit_ts, v.score, h.visit_id AS last_visit_id, h.score AS last_score,
    (v.admit_ts::DATE - h.admit_ts::DATE)::INTEGER AS days_since, v.score - h.score AS score_change
FROM visit_summary v
LEFT JOIN visit_summary h ON h.patient_id = v.patient_id AND h.admit_ts < v.admit_ts AND h.score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY v.visit_id ORDER BY h.admit_ts DESC, h.visit_id DESC) = 1
