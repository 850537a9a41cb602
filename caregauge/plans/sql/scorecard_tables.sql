-- The size of each scorecard.
SELECT 'visit_compliance' AS table_name, count(*) AS row_count FROM visit_compliance
UNION ALL SELECT 'clinic_monthly_compliance', count(*) FROM clinic_monthly_compliance
UNION ALL SELECT 'provider_compliance_ranking', count(*) FROM provider_compliance_ranking
UNION ALL SELECT 'service_compliance_rollup', count(*) FROM service_compliance_rollup
UNION ALL SELECT 'daily_screening_calendar', count(*) FROM daily_screening_calendar
UNION ALL SELECT 'completion_rule_comparison', count(*) FROM completion_rule_comparison
