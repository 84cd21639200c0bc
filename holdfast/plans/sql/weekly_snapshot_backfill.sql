-- with: moments = weekly_moments, labelled
SELECT snapshot_as_of::DATE AS snapshot_date, member_id, first_seen, last_checkin, tenure_days,
    days_since_last_checkin, attend_recent_28, attend_prior_29_84, lifetime_attend, class_type_share_endurance,
    tenure_bucket, plan_norm, churned
FROM labelled
