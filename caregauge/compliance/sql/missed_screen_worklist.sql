-- The missed visits, numbered by patient name.
SELECT
    row_number() OVER (
        ORDER BY
            patient_name NULLS FIRST, mrn NULLS FIRST, admit_ts, visit_number NULLS FIRST,
            current_location NULLS FIRST, provider_name NULLS FIRST
    ) AS list_position,
    *
FROM (
    SELECT DISTINCT patient_name, mrn, admit_ts, visit_number, current_location, provider_name
    FROM audit_report
    WHERE missed = 1
)
ORDER BY list_position
