-- with: scores
SELECT member_id, scored_on, risk_score, risk_tier, in_top_share
FROM (SELECT DISTINCT member_id, scored_on FROM external_scores) LEFT JOIN (
    SELECT *, rank() OVER (whole ORDER BY score DESC) <= greatest(count(*) OVER whole // 5, 1) AS in_top_share
    FROM scores WINDOW whole AS (PARTITION BY scored_on)
) USING (member_id, scored_on)
