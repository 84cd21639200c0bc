-- with: counted
SELECT folder_id, member_id, min(class_ts) AS first_seen, max(class_ts) AS last_checkin,
    date_sub('day', first_seen, t) AS tenure_days,
    date_sub('day', last_checkin, t) AS days_since_last_checkin,
    count(*) FILTER (class_ts >= t - INTERVAL 28 DAY) AS attend_recent_28,
    count(*) FILTER (class_ts BETWEEN t - INTERVAL 84 DAY AND t - INTERVAL 29 DAY) AS attend_prior_29_84,
    count(*) AS lifetime_attend,
    avg((lower(class_type) = 'endurance')::INT) AS class_type_share_endurance,
    CASE
        WHEN tenure_days < 90 THEN 'New (0-3mo)'
        WHEN tenure_days < 180 THEN 'Early (3-6mo)'
        WHEN tenure_days < 365 THEN 'Established (6-12mo)'
        ELSE 'Long-Term (12+mo)'
    END AS tenure_bucket,
    t AS snapshot_as_of
FROM counted GROUP BY folder_id, member_id, t
