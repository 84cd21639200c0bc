-- with: labelled_scores
SELECT scored_on, members, top_k, cutoff, count(*) FILTER (score >= cutoff) AS flagged,
    count(*) FILTER (score >= cutoff AND churned = 1) AS hits, hits / flagged AS precision_at_top_share,
    coalesce(hits / nullif(sum(churned), 0), 0) AS recall_at_top_share
FROM labelled_scores JOIN (
    SELECT scored_on, count(*) AS members, greatest(members // 5, 1) AS top_k,
        list(score ORDER BY score DESC)[top_k] AS cutoff
    FROM labelled_scores GROUP BY scored_on
) USING (scored_on) GROUP BY scored_on, members, top_k, cutoff
