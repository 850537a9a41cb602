-- The size of each history table.
SELECT 'visit_summary' AS table_name, count(*) AS row_count FROM visit_summary
UNION ALL SELECT 'visit_lookback', count(*) FROM visit_lookback
UNION ALL SELECT 'attestation_check', count(*) FROM attestation_check
UNION ALL SELECT 'patients_due', count(*) FROM patients_due
UNION ALL SELECT 'coverage_intervals', count(*) FROM coverage_intervals
UNION ALL SELECT 'last_score_as_of', count(*) FROM last_score_as_of
UNION ALL SELECT 'score_trajectory', count(*) FROM score_trajectory
UNION ALL SELECT 'high_score_followup', count(*) FROM high_score_followup
UNION ALL SELECT 'screening_control_chart', count(*) FROM screening_control_chart
UNION ALL SELECT 'provider_case_mix', count(*) FROM provider_case_mix
UNION ALL SELECT 'lookback_sensitivity', count(*) FROM lookback_sensitivity
UNION ALL SELECT 'required_screen_schedule', count(*) FROM required_screen_schedule
UNION ALL SELECT 'unscored_streaks', count(*) FROM unscored_streaks
UNION ALL SELECT 'time_to_first_score', count(*) FROM time_to_first_score
UNION ALL SELECT 'band_transitions', count(*) FROM band_transitions
