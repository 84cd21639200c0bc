-- with: roster
WITH member_months AS (
    SELECT plan_norm, member_since AS joins,
        greatest(coalesce(least(plan_cancel_date, plan_end_date), TIMESTAMP '9999-01-01'), member_since) AS leaves,
        unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-09-01', INTERVAL 1 MONTH)) AS began
    FROM roster WHERE member_since IS NOT NULL AND plan_norm <> 'Coach/Staff'
)
SELECT strftime(began, '%Y-%m') AS month, plan_norm,
    count(*) FILTER (joins < began AND leaves >= began) AS opening_members,
    count(*) FILTER (date_trunc('month', joins) = began) AS joiners,
    count(*) FILTER (date_trunc('month', leaves) = began) AS leavers,
    opening_members + joiners - leavers AS closing_members,
    count(*) FILTER (joins < began AND date_trunc('month', leaves) = began) / nullif(opening_members, 0) AS churn_rate
FROM member_months GROUP BY began, plan_norm
