-- with: training
SELECT member_id, if(churned = 1, 'active_but_ended', 'ended_without_date') AS conflict, status,
    least(plan_cancel_date, plan_end_date) AS leave_date, days_since_last_checkin
FROM (SELECT *, regexp_replace(status, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS word FROM training)
WHERE (churned = 1 AND word = 'active') OR (leave_date IS NULL AND word IN ('cancelled', 'canceled', 'expired'))
