-- Each service with its group, subgroup and specialty suffix.
SELECT
    s.service_id,
    g.description AS service,
    u.description AS service_subgroup,
    coalesce(' - ' || CASE
        WHEN g.folded = 'medicine' THEN 'Medical Oncology'
        WHEN g.folded = 'neurology' THEN 'Neurology Oncology'
        WHEN contains(lower(u.description), 'otolaryngology') THEN 'Otolaryngology'
        WHEN g.folded = 'surgery' THEN 'General Surgery'
        WHEN g.folded = 'pediatrics' THEN 'Pediatrics'
        WHEN contains(lower(u.description), 'transplant') THEN 'Transplant'
    END, '') AS specialty
FROM services s
LEFT JOIN (SELECT *, lower(rtrim(description, ' ')) AS folded FROM service_groups) g
    ON lower(rtrim(g.code, ' ')) = lower(rtrim(s.group_code, ' '))
LEFT JOIN service_subgroups u
    ON lower(rtrim(u.code, ' ')) = lower(rtrim(s.subgroup_code, ' ')) AND g.folded <> 'radiation medicine'
