-- The scores in each visit's window under all of the person's patient ids.
WITH screens AS (
    SELECT person_id, admit_ts
    FROM visit_summary
    JOIN patient_identity_clusters USING (patient_id)
    WHERE score IS NOT NULL
)
SELECT
    visit_id, patient_id, p.person_id, window_scores AS own_scores, count(s.admit_ts) AS person_scores,
    (covered = 0 AND person_scores > 0)::INTEGER AS newly_covered
FROM visit_lookback v
JOIN patient_identity_clusters p USING (patient_id)
LEFT JOIN screens s ON s.person_id = p.person_id AND s.admit_ts BETWEEN v.admit_ts::DATE - 45 AND v.admit_ts::DATE + 1
WHERE person_patients > 1
GROUP BY visit_id, patient_id, p.person_id, window_scores, covered
