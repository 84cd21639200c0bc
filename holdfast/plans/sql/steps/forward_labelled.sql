-- with: training
SELECT snapshot_as_of::DATE AS snapshot_date, member_id, days_since_last_checkin, attend_recent_28,
    attend_prior_29_84, lifetime_attend, tenure_days, tenure_bucket, plan_norm,
    coalesce(
        plan_cancel_date <= snapshot_as_of + INTERVAL 30 DAY OR plan_end_date < snapshot_as_of + INTERVAL 30 DAY, false
    )::BIGINT AS will_churn,
    if(will_churn = 1, least(plan_cancel_date, plan_end_date), NULL) AS leave_date
FROM training WHERE churned = 0 AND attend_recent_28 >= 1
