-- with: activity, roster
SELECT a.*, coalesce(r.plan_norm, 'Other') AS plan_norm, r.status, r.plan_cancel_date, r.plan_end_date,
    r.member_since, coalesce(r.first_name, '') AS first_name, coalesce(r.last_name, '') AS last_name
FROM activity a LEFT JOIN roster r USING (folder_id, member_id)
