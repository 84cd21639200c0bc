-- with: labelled_scores
SELECT scored_on, count(*) AS members, sum(churned)::BIGINT AS positives,
    coalesce(avg(precision_here) FILTER (churned = 1), 0) AS pr_auc
FROM (SELECT *, avg(churned) OVER (PARTITION BY scored_on ORDER BY score DESC) AS precision_here FROM labelled_scores)
GROUP BY scored_on
