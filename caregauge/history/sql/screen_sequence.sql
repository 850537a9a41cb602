-- Each scored visit with the patient's screen before it.
SELECT
    *, lag(visit_id) OVER in_order AS last_visit_id, lag(admit_ts) OVER in_order AS last_admit_ts,
    lag(score) OVER in_order AS score_before, lag(band) OVER in_order AS band_before
FROM visit_summary
WHERE score IS NOT NULL
WINDOW in_order AS (PARTITION BY patient_id ORDER BY admit_ts, visit_id)
