-- with: labelled_scores
SELECT scored_on, decile, count(*) AS members, sum(churned)::BIGINT AS positives, avg(score) AS mean_score,
    avg(churned) AS churn_rate, avg(churned) / nullif(overall_rate, 0) AS lift,
    sum(sum(churned)) OVER (PARTITION BY scored_on ORDER BY decile) / nullif(all_positives, 0) AS cumulative_recall
FROM (
    SELECT *, 1 + 10 * (row_number() OVER (whole ORDER BY score DESC, member_id) - 1) // count(*) OVER whole AS decile,
        avg(churned) OVER whole AS overall_rate, sum(churned) OVER whole AS all_positives
    FROM labelled_scores WINDOW whole AS (PARTITION BY scored_on)
) GROUP BY scored_on, decile, overall_rate, all_positives
