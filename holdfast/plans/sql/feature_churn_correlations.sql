-- with: input_values
SELECT feature, avg(value) FILTER (churned = 1) AS mean_churned, avg(value) FILTER (churned = 0) AS mean_retained,
    nullif(corr(value, churned), 'NaN') AS pearson, nullif(corr(mean_rank, churned), 'NaN') AS spearman
FROM (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM input_values WINDOW ascending AS (PARTITION BY feature ORDER BY value)
) GROUP BY feature
