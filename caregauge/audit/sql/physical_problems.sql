-- The physical checklist of each visit that answered it.
WITH ticked AS (
    SELECT
        patient_name, mrn, visit_number, clinic, specialty,
        max(label = 'appearance')::INTEGER AS physical_appearance,
        max(label = 'substance abuse')::INTEGER AS physical_substance_abuse,
        max(label = 'constipation')::INTEGER AS physical_constipation,
        max(label = 'diarrhea')::INTEGER AS physical_diarrhea,
        max(label = 'weight loss/gain')::INTEGER AS physical_weight_loss_gain,
        max(label = 'eating')::INTEGER AS physical_eating,
        max(label = 'indigestion')::INTEGER AS physical_indigestion,
        max(label = 'bathing/dressing')::INTEGER AS physical_bathing_dressing,
        max(label = 'getting around')::INTEGER AS physical_getting_around,
        max(label = 'breathing')::INTEGER AS physical_breathing,
        max(label = 'changes in urination')::INTEGER AS physical_changes_in_urination,
        max(label = 'fatigue')::INTEGER AS physical_fatigue,
        max(label = 'feeling swollen')::INTEGER AS physical_feeling_swollen,
        max(label = 'fevers')::INTEGER AS physical_fevers,
        max(label = 'memory/concentration')::INTEGER AS physical_memory_concentration,
        max(label = 'mouth sores')::INTEGER AS physical_mouth_sores,
        max(label = 'nausea')::INTEGER AS physical_nausea,
        max(label = 'nose dry/congestion')::INTEGER AS physical_nose_dry_congestion,
        max(label = 'pain')::INTEGER AS physical_pain,
        max(label = 'sexual')::INTEGER AS physical_sexual,
        max(label = 'skin dry/itchy')::INTEGER AS physical_skin_dry_itchy,
        max(label = 'sleep')::INTEGER AS physical_sleep,
        max(label = 'tingling in hands/feet')::INTEGER AS physical_tingling_in_hands_feet
    FROM cohort_answers
    WHERE item = 'physical'
    GROUP BY ALL
)
SELECT
    patient_name, mrn, visit_number, clinic, specialty,
    list_sum([*COLUMNS('^physical_')])::INTEGER AS physical_total,
    * EXCLUDE (patient_name, mrn, visit_number, clinic, specialty)
FROM ticked
