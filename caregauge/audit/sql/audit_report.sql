-- Every cohort row with the screening rows of its visit number.
SELECT
    c.patient_name, c.mrn, c.visit_number, c.admit_ts, c.provider_name,
    c.clinic || if(lower(rtrim(c.clinic, ' ')) = 'multispecialty clinic', c.specialty, '') AS current_location,
    coalesce(
        first_clinic || if(lower(rtrim(first_clinic, ' ')) = 'multispecialty clinic', first_specialty, ''),
        current_location
    ) AS first_screen_location,
    c.service, c.service_subgroup, c.specialty, c.type_code, c.care_level_code,
    score, first_score, declined, attested, lookback_count,
    if(s.screened = 1, 0, 1) AS missed,
    if(s.screened = 1, 1, 0) AS screened,
    if(period_count > 1 AND first_score IS NOT NULL, 1, NULL) AS multiple_screens,
    coalesce(s.problem_values, repeat(',', 43)) AS problem_values,
    commented, comment_text, comment_without_problem,
    (number BETWEEN 0 AND 4)::INTEGER AS band_0_4,
    (number BETWEEN 5 AND 8)::INTEGER AS band_5_8,
    (number BETWEEN 9 AND 10)::INTEGER AS band_9_10,
    (first_score IS NOT NULL)::INTEGER AS completed
FROM visit_cohort c
LEFT JOIN visit_screening s USING (visit_number)
LEFT JOIN value_readings ON value = first_score
