-- with: raw_checkins, raw_memberships
SELECT class_ts AS text FROM raw_checkins
UNION SELECT unnest([member_since, plan_cancel_date, plan_end_date]) FROM raw_memberships
