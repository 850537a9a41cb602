-- The family checklist of each visit that answered it.
WITH ticked AS (
    SELECT
        patient_name, mrn, visit_number, clinic, specialty,
        max(label = 'dealing with children')::INTEGER AS family_dealing_with_children,
        max(label = 'dealing with partner')::INTEGER AS family_dealing_with_partner,
        max(label = 'ability to have children')::INTEGER AS family_ability_to_have_children,
        max(label = 'family health issues')::INTEGER AS family_family_health_issues
    FROM cohort_answers
    WHERE item = 'family'
    GROUP BY ALL
)
SELECT
    patient_name, mrn, visit_number, clinic, specialty,
    list_sum([*COLUMNS('^family_')])::INTEGER AS family_total,
    * EXCLUDE (patient_name, mrn, visit_number, clinic, specialty)
FROM ticked
