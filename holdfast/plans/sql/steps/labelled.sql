-- with: features
SELECT *, coalesce(plan_cancel_date <= snapshot_as_of OR plan_end_date < snapshot_as_of, false)::BIGINT AS churned,
    if(churned = 1, coalesce(plan_cancel_date, plan_end_date), NULL) AS churn_event_date,
    if(churned = 1, 'membership', 'none') AS churn_event_type
FROM features
