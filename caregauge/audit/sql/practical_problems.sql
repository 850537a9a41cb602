-- The practical checklist of each visit that answered it.
WITH ticked AS (
    SELECT
        patient_name, mrn, visit_number, clinic, specialty,
        max(label = 'child care')::INTEGER AS practical_child_care,
        max(label = 'housing')::INTEGER AS practical_housing,
        max(label = 'insurance/financial')::INTEGER AS practical_insurance_financial,
        max(label = 'transportation')::INTEGER AS practical_transportation,
        max(label = 'work/school')::INTEGER AS practical_work_school,
        max(label = 'treatment decisions')::INTEGER AS practical_treatment_decisions
    FROM cohort_answers
    WHERE item = 'practical'
    GROUP BY ALL
)
SELECT
    patient_name, mrn, visit_number, clinic, specialty,
    list_sum([*COLUMNS('^practical_')])::INTEGER AS practical_total,
    * EXCLUDE (patient_name, mrn, visit_number, clinic, specialty)
FROM ticked
