-- Per clinic, the audit's verdict on each visit against that of the visit's own window.
SELECT
    current_location, count(*) AS visit_count,
    count(*) FILTER (screened) AS screened_visits,
    count(*) FILTER (covered = 1) AS covered_visits,
    count(*) FILTER (screened AND covered = 0) AS screened_not_covered,
    count(*) FILTER (NOT screened AND covered = 1) AS covered_not_screened,
    (screened_visits - covered_visits) / visit_count AS overstatement
FROM (
    SELECT DISTINCT
        visit_id,
        if(lower(rtrim(clinic, ' ')) = 'multispecialty clinic', clinic || specialty, clinic) AS current_location,
        EXISTS (FROM visit_screening s WHERE s.visit_number = c.visit_number AND s.screened = 1) AS screened
    FROM visit_cohort c
)
JOIN visit_lookback USING (visit_id)
GROUP BY current_location
