-- The visit numbers with several report rows.
WITH reported AS (
    SELECT
        visit_number, count(*) AS report_rows, count(DISTINCT [score]) AS scores,
        count(DISTINCT [declined]) AS declined_values, count(DISTINCT [comment_text]) AS comment_texts
    FROM audit_report
    GROUP BY visit_number
), admitted AS (
    SELECT visit_number, count(*) AS cohort_rows, count(DISTINCT visit_id) AS visit_count
    FROM visit_cohort
    GROUP BY visit_number
)
SELECT visit_number, report_rows, cohort_rows, visit_count, scores, declined_values, comment_texts
FROM reported
JOIN admitted USING (visit_number)
WHERE report_rows > 1
