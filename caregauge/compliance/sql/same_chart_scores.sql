-- Visits on whose day a score was charted in their chart under another visit.
WITH scored AS (
    SELECT DISTINCT *
    FROM clinical_documents
    WHERE document_id IN (SELECT document_id FROM answers_by_name WHERE item = 'score' AND value IS NOT NULL)
)
SELECT
    c.*, count(*) AS other_documents,
    (SELECT count(*) FROM scored own WHERE own.visit_id = c.visit_id) AS own_documents
FROM (SELECT DISTINCT visit_id, patient_id, chart_id, admit_date FROM visit_cohort) c
JOIN scored d
    ON d.patient_id = c.patient_id AND d.chart_id = c.chart_id AND d.visit_id <> c.visit_id
    AND d.created_ts BETWEEN admit_date AND admit_date + 1
GROUP BY c.visit_id, c.patient_id, c.chart_id, admit_date
