-- with: moments = scoring_moments, training, scores
SELECT m.*, s.scored_on, s.score, s.risk_score, s.risk_tier,
    row_number() OVER (PARTITION BY s.scored_on ORDER BY s.score DESC, m.member_id) AS position
FROM training m JOIN scores s ON s.member_id = m.member_id AND s.scored_on = m.snapshot_as_of::DATE
WHERE plan_norm IN ('Unlimited', 'Limited') AND days_since_last_checkin BETWEEN 21 AND 45
