-- Comments without a ticked problem, and when the patient first had their text.
SELECT DISTINCT
    mrn, visit_number, admit_ts, comment_text,
    coalesce(
        (SELECT min(o.admit_ts) FROM audit_report o WHERE o.mrn = r.mrn AND o.comment_text = r.comment_text), admit_ts
    ) AS first_used_ts,
    EXISTS (
        FROM audit_report o WHERE o.mrn = r.mrn AND o.comment_text = r.comment_text AND o.admit_ts < r.admit_ts
    )::INTEGER AS copied
FROM audit_report r
WHERE comment_without_problem = 1
