-- The emotional checklist of each visit that answered it.
WITH ticked AS (
    SELECT
        patient_name, mrn, visit_number, clinic, specialty,
        max(label = 'depression')::INTEGER AS emotional_depression,
        max(label = 'fears')::INTEGER AS emotional_fears,
        max(label = 'nervousness')::INTEGER AS emotional_nervousness,
        max(label = 'sadness')::INTEGER AS emotional_sadness,
        max(label = 'worry')::INTEGER AS emotional_worry,
        max(label = 'loss of interest in usual activities')::INTEGER AS emotional_loss_of_interest_in_usual_activities,
        max(label = 'spiritual/religious concerns')::INTEGER AS spiritual_concerns
    FROM cohort_answers
    WHERE item = 'emotional'
    GROUP BY ALL
)
SELECT
    patient_name, mrn, visit_number, clinic, specialty,
    list_sum([*COLUMNS('^emotional_')])::INTEGER AS emotional_total,
    * EXCLUDE (patient_name, mrn, visit_number, clinic, specialty)
FROM ticked
