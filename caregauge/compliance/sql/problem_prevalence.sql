-- The share of answered checklists that tick each problem.
SELECT
    clinic, item, p.label,
    count(DISTINCT (patient_name, mrn, visit_number, specialty)) AS answered,
    count(DISTINCT (patient_name, mrn, visit_number, specialty)) FILTER (a.label = p.label) AS ticked,
    ticked / answered AS prevalence
FROM cohort_answers a
JOIN listed_problems p USING (item)
GROUP BY clinic, item, p.label
