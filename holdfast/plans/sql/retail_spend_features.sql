-- with: activity
WITH spending AS (
    SELECT a.member_id,
        coalesce(sum(amount) FILTER (purchased_at >= snapshot_as_of - INTERVAL 28 DAY), 0) AS recent,
        coalesce(sum(amount) FILTER (
            purchased_at BETWEEN snapshot_as_of - INTERVAL 84 DAY AND snapshot_as_of - INTERVAL 29 DAY
        ), 0) AS earlier,
        coalesce(sum(amount) FILTER (purchased_at >= snapshot_as_of - INTERVAL 90 DAY), 0) AS last_90d,
        coalesce(sum(amount), 0) AS lifetime,
        date_sub('day', max(purchased_at) FILTER (amount > 0), snapshot_as_of) AS days_since_last_purchase
    FROM activity a LEFT JOIN (SELECT DISTINCT ON (purchase_id) * FROM retail_purchases) p
        ON p.member_id = a.member_id AND purchased_at <= snapshot_as_of
    GROUP BY a.member_id, snapshot_as_of
)
SELECT member_id, recent::DECIMAL(20, 2) AS retail_spend_recent, earlier::DECIMAL(20, 2) AS retail_spend_prior,
    last_90d::DECIMAL(20, 2) AS retail_spend_last_90d, lifetime::DECIMAL(20, 2) AS lifetime_retail_spend,
    recent / 4 - earlier / 8 AS retail_spend_delta,
    if(earlier > 0, (recent / 4) / (earlier / 8), NULL) AS retail_spend_ratio,
    if(lifetime > 0, recent / lifetime, NULL) AS recent_spend_share, days_since_last_purchase
FROM spending
