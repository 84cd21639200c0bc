-- with: eligible
SELECT scored_on, position, member_id,
    coalesce(nullif(trim(
        regexp_replace(first_name, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') || ' '
        || regexp_replace(last_name, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), ' '
    ), ''), member_id) AS member_name,
    plan_norm, tenure_bucket, days_since_last_checkin, attend_recent_28, risk_score, risk_tier
FROM eligible WHERE position <= 15
