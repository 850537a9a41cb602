-- Every visit under the first rule of the cohort that it fails.
WITH judged AS (
    SELECT DISTINCT
        visit_id,
        CASE
            WHEN admit_ts IS NULL THEN 1
            WHEN NOT EXISTS (FROM audit_period WHERE admit_ts BETWEEN opens AND closes) THEN 2
            WHEN NOT EXISTS (FROM audited_clinics x WHERE x.location_id = v.location_id) THEN 3
            WHEN lower(rtrim(type_code, ' ')) IS DISTINCT FROM 'outpatient' THEN 4
            WHEN lower(rtrim(visit_status, ' ')) = 'can' THEN 5
            WHEN visit_status IS NULL THEN 6
            WHEN NOT EXISTS (FROM locations x WHERE x.location_id = v.location_id) THEN 7
            WHEN NOT EXISTS (FROM location_labels x WHERE x.location_id = v.location_id) THEN 8
            WHEN NOT EXISTS (FROM services x WHERE x.service_id = v.service_id) THEN 9
            ELSE 10
        END AS failed
    FROM visits v
)
SELECT
    step, reason,
    (SELECT count(*) FROM judged WHERE failed = step) AS visit_count,
    (SELECT count(*) FROM judged WHERE failed > step) AS remaining
FROM (
    VALUES
        (1, 'no_admit_time'), (2, 'outside_period'), (3, 'other_clinic'), (4, 'not_outpatient'), (5, 'cancelled'),
        (6, 'no_status'), (7, 'no_location'), (8, 'no_label'), (9, 'no_service'), (10, 'kept')
) reasons (step, reason)
