-- Each clinic's monthly scorecard.
SELECT
    current_location, date_trunc('month', admit_ts)::DATE AS admit_month, count(*) AS visit_count,
    count(DISTINCT mrn) AS patients,
    count(*) FILTER (scored = 1) AS scored_visits,
    count(*) FILTER (declined = 1) AS declined_visits,
    count(*) FILTER (screened = 0) AS missed_visits,
    avg(screened) AS screened_rate,
    sum(sum(screened)) OVER so_far / sum(count(*)) OVER so_far AS running_rate
FROM visit_compliance
GROUP BY current_location, admit_month
WINDOW so_far AS (PARTITION BY current_location ORDER BY admit_month)
