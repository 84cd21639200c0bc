-- with: moments = weekly_moments, counted
SELECT t::DATE AS snapshot_date, member_id, count(*) FILTER (received_at > t) AS late_checkins,
    (sum((class_ts >= t - INTERVAL 28 DAY)::INT) FILTER (received_at <= t))::BIGINT AS first_recent_28,
    count(*) FILTER (class_ts >= t - INTERVAL 28 DAY) AS rerun_recent_28,
    date_sub('day', max(class_ts) FILTER (received_at <= t), t) AS first_recency,
    date_sub('day', max(class_ts), t) AS rerun_recency
FROM counted GROUP BY t, member_id HAVING late_checkins > 0
