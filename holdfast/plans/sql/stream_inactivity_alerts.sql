-- with: moments = cap_moment, counted
SELECT member_id, class_ts AS last_checkin, class_ts + INTERVAL 336 HOUR AS alert_at,
    lead(class_ts) OVER (PARTITION BY member_id ORDER BY class_ts) AS returned_at
FROM (SELECT DISTINCT member_id, class_ts, t FROM counted) QUALIFY coalesce(returned_at, t) >= alert_at
