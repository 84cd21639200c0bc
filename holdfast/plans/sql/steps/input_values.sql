-- with: training
SELECT snapshot_as_of, member_id, churned, feature, value
FROM training UNPIVOT (
    value FOR feature IN (days_since_last_checkin, attend_recent_28, attend_prior_29_84, lifetime_attend, tenure_days)
)
