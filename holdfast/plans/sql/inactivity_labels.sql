-- with: training
SELECT member_id, days_since_last_checkin, (days_since_last_checkin >= 14)::BIGINT AS inactive, churned,
    ['neither', 'attending_after_churn', 'silent', 'both'][1 + churned + 2 * inactive] AS agreement,
    member_id IN (SELECT member_id FROM roster) AS on_roster
FROM training
