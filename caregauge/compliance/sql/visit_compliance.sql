-- The report with one row per visit and clinic.
SELECT
    *,
    CASE
        WHEN scored = 1 THEN 'score'
        WHEN declined = 1 THEN 'declined'
        WHEN attested = 1 THEN 'attested'
        WHEN screened = 1 THEN 'lookback'
        ELSE 'missed'
    END AS basis
FROM (
    SELECT
        mrn, visit_number, admit_ts, current_location, provider_name, service, specialty, count(*) AS report_rows,
        max(if(score IS NULL, 0, 1)) AS scored,
        max(if(declined = 1, 1, 0)) AS declined,
        max(if(attested = 1, 1, 0)) AS attested,
        max(screened) AS screened,
        max(completed) AS completed
    FROM audit_report
    GROUP BY ALL
)
