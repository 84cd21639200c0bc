-- with: activity
SELECT member_id,
    count(*) FILTER (class_ts >= t - INTERVAL 14 DAY) AS attendance_last_14d,
    count(*) FILTER (class_ts >= t - INTERVAL 45 DAY) AS attendance_last_45d,
    count(*) FILTER (class_ts >= t - INTERVAL 60 DAY) AS attendance_last_60d,
    count(*) FILTER (class_ts < first_seen + INTERVAL 30 DAY) AS attendance_first_30d,
    attend_recent_28 / 4 AS weekly_attendance_recent,
    lifetime_attend / greatest(tenure_days / 7, 1) AS avg_weekly_attendance_lifetime,
    tenure_days / 30.4375::DOUBLE AS tenure_months,
    count(DISTINCT date_sub('hour', class_ts, t) // 168) FILTER (date_sub('hour', class_ts, t) // 168 <= 5) / 6
        AS attendance_consistency_6w
FROM counted JOIN activity USING (member_id) GROUP BY member_id, attend_recent_28, lifetime_attend, tenure_days
