-- with: export_folder_check, training
SELECT folder_id, member_id, snapshot_as_of, first_seen, last_checkin, tenure_days, days_since_last_checkin,
    attend_recent_28, attend_prior_29_84, lifetime_attend, class_type_share_endurance, tenure_bucket, plan_norm,
    churned, churn_event_date, churn_event_type, if(has_roster, 'membership-status', 'no-membership-data') AS label_mode
FROM training JOIN export_folder_check USING (folder_id) WHERE verdict = 'ok'
