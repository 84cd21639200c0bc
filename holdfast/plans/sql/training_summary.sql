-- with: moments = weekly_moments, training
SELECT 'membership-status' AS label_mode, count(*) AS snapshots, coalesce(min(size), 0) AS min_candidates,
    coalesce(floor(median(size)), 0)::BIGINT AS median_candidates, coalesce(max(size), 0) AS max_candidates,
    coalesce(sum(size), 0)::BIGINT AS candidates, coalesce(sum(gone), 0)::BIGINT AS positives,
    if(candidates > 0, positives / candidates, 0) AS positive_rate,
    positives >= 2 AND candidates - positives >= 2 AS trainable
FROM (
    SELECT count(*) AS size, sum(churned) AS gone FROM training
    WHERE snapshot_as_of >= DATE '2024-07-13' GROUP BY snapshot_as_of
)
