-- with: scores
WITH calendar AS (
    SELECT scored_on, lag(scored_on) OVER (ORDER BY scored_on) AS before
    FROM (SELECT DISTINCT scored_on FROM external_scores) QUALIFY before IS NOT NULL
), earlier AS (
    SELECT member_id, c.scored_on, risk_tier FROM scores s JOIN calendar c ON s.scored_on = c.before
), later AS (
    SELECT member_id, scored_on, risk_tier FROM scores JOIN calendar USING (scored_on)
)
SELECT *, members / sum(members) OVER (PARTITION BY scored_on, from_tier) AS share FROM (
    SELECT scored_on, coalesce(earlier.risk_tier, 'Unscored') AS from_tier,
        coalesce(later.risk_tier, 'Unscored') AS to_tier, count(*) AS members
    FROM earlier FULL JOIN later USING (member_id, scored_on) GROUP BY ALL
)
