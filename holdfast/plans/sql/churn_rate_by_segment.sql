-- with: training
SELECT coalesce(tenure_bucket, 'ALL') AS tenure_bucket, coalesce(plan_norm, 'ALL') AS plan_norm,
    coalesce(band, 'ALL') AS recency_band, count(*) AS members, sum(churned)::BIGINT AS churned_members,
    avg(churned) AS churn_rate, avg(churned) / nullif((SELECT avg(churned) FROM training), 0) AS lift
FROM (
    SELECT *, CASE
            WHEN days_since_last_checkin <= 13 THEN '0-13'
            WHEN days_since_last_checkin <= 20 THEN '14-20'
            WHEN days_since_last_checkin <= 45 THEN '21-45'
            ELSE '46+'
        END AS band
    FROM training
) m GROUP BY CUBE (m.tenure_bucket, m.plan_norm, band) HAVING count(*) > 0
