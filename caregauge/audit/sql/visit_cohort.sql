-- The eligible visits of the period, with clinic and service names.
SELECT
    mrn, visit_number, admit_ts::DATE AS admit_date, patient_name, display_name AS clinic, name AS location_name,
    type_code, admit_ts, provider_name, service, service_subgroup, specialty, visit_id, chart_id, patient_id,
    care_level_code, if(arc_type = 99, 0, arc_type) AS arc_type
FROM eligible_visits
JOIN audit_period ON admit_ts BETWEEN opens AND closes
JOIN locations USING (location_id)
JOIN location_labels USING (location_id)
JOIN service_specialties USING (service_id)
