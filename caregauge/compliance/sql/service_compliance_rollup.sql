-- Compliance by clinic, service and specialty, with subtotals.
SELECT
    (3 - grouping(current_location) - grouping(service) - grouping(specialty))::INTEGER AS depth,
    current_location, service, specialty, count(*) AS visit_count, count(DISTINCT mrn) AS patients,
    count(DISTINCT mrn) FILTER (screened = 0) AS missed_patients,
    avg(screened) AS screened_rate, avg(completed) AS completed_rate
FROM visit_compliance
GROUP BY ROLLUP (current_location, service, specialty)
HAVING count(*) > 0
