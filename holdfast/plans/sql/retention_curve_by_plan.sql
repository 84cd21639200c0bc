-- with: roster
SELECT plan_norm, date_diff('month', member_since, observed) AS months_since_join, count(*) AS observed_members,
    count(attended) AS retained_members, retained_members / observed_members AS retention_rate
FROM (
    SELECT *, unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-08-01', INTERVAL 1 MONTH)) AS observed
    FROM roster
)
LEFT JOIN (SELECT DISTINCT member_id, date_trunc('month', class_ts) AS observed, true AS attended FROM checkins)
    USING (member_id, observed)
WHERE months_since_join >= 0 GROUP BY plan_norm, months_since_join
