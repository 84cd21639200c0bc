-- with: training
SELECT CASE
        WHEN member_since IS NULL THEN 'unknown'
        WHEN member_since < TIMESTAMP '2023-07-01' THEN 'legacy'
        ELSE 'post_acquisition'
    END AS member_origin,
    plan_norm, count(*) AS members, sum(churned)::BIGINT AS churned_members, avg(churned) AS churn_rate,
    avg(attend_recent_28) AS mean_attend_recent_28, median(tenure_days)::DOUBLE AS median_tenure_days
FROM training GROUP BY ALL
