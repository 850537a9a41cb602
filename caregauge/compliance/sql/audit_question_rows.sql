-- One scorecard row per visit.
SELECT DISTINCT
    mrn, visit_number, clinic, specialty, 16 AS question_order, 'Was the screening completed?' AS question,
    (visit_number IS NOT NULL AND EXISTS (
        FROM first_screen f WHERE f.mrn = c.mrn AND first_clinic = clinic AND first_score IS NOT NULL
    ))::INTEGER AS checked
FROM visit_cohort c
