-- with: training, attendance_window_features
SELECT plan_norm, CASE
        WHEN attendance_first_30d <= 3 THEN '1-3'
        WHEN attendance_first_30d <= 7 THEN '4-7'
        WHEN attendance_first_30d <= 11 THEN '8-11'
        ELSE '12+'
    END AS first_month_band,
    count(*) AS members, count(*) FILTER (retained) AS retained_members, sum(churned)::BIGINT AS churned_members,
    retained_members / members AS retention_rate
FROM attendance_window_features JOIN (
    SELECT *, EXISTS (
            SELECT 1 FROM checkins c WHERE c.member_id = m.member_id
                AND class_ts >= first_seen + INTERVAL 150 DAY AND class_ts < first_seen + INTERVAL 180 DAY
        ) AS retained
    FROM training m WHERE tenure_days >= 180
) USING (member_id) GROUP BY 1, 2
