-- Each visit judged by its own window.
SELECT
    v.visit_id, v.patient_id, v.location_id, v.admit_ts, count(*) AS window_visits, count(h.score) AS window_scores,
    max(h.score) AS highest_score, (window_scores > 0 OR max(v.attested + v.declined) > 0)::INTEGER AS covered
FROM visit_summary v
JOIN visit_summary h
    ON h.patient_id = v.patient_id AND h.admit_ts BETWEEN v.admit_ts::DATE - 45 AND v.admit_ts::DATE + 1
GROUP BY v.visit_id, v.patient_id, v.location_id, v.admit_ts
