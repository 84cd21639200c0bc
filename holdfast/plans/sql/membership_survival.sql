-- with: training
WITH durations AS (
    SELECT plan_norm, churned, greatest(
            date_sub('day', member_since, if(churned = 1, least(plan_cancel_date, plan_end_date), snapshot_as_of)), 0
        ) AS duration_days,
        count(*) OVER (PARTITION BY plan_norm ORDER BY duration_days DESC) AS at_risk
    FROM training WHERE member_since <= snapshot_as_of
)
SELECT plan_norm, duration_days, at_risk, count(*) AS events,
    product(1 - count(*) / at_risk) OVER (PARTITION BY plan_norm ORDER BY duration_days) AS survival
FROM durations WHERE churned = 1 GROUP BY plan_norm, duration_days, at_risk
