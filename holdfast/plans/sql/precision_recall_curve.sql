-- with: labelled_scores
SELECT DISTINCT scored_on, score AS threshold, count(*) OVER above AS flagged,
    (sum(churned) OVER above)::BIGINT AS hits,
    hits / flagged AS precision, coalesce(hits / nullif(sum(churned) OVER whole, 0), 0) AS recall,
    coalesce((flagged - hits) / nullif(sum(1 - churned) OVER whole, 0), 0) AS false_positive_rate
FROM labelled_scores
WINDOW whole AS (PARTITION BY scored_on), above AS (PARTITION BY scored_on ORDER BY score DESC)
