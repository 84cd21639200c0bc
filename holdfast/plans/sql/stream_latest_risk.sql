-- with: scores
SELECT member_id, scored_on, score, risk_tier, lag(risk_tier) OVER by_date AS previous_tier,
    coalesce(tier_level > lag(tier_level) OVER by_date, false) AS escalated, count(*) OVER by_date AS dates_scored
FROM scores WINDOW by_date AS (PARTITION BY member_id ORDER BY scored_on)
QUALIFY lead(scored_on) OVER by_date IS NULL
