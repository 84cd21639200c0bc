-- with: training
SELECT member_id, plan_norm, plan_cancel_date, date_sub('day', snapshot_as_of, plan_cancel_date) AS days_until_cancel,
    plan_cancel_date <= snapshot_as_of + INTERVAL 30 DAY AS within_lookahead, days_since_last_checkin, attend_recent_28
FROM training WHERE churned = 0 AND plan_cancel_date > snapshot_as_of
