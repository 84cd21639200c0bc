-- with: moments = weekly_moments, input_values
WITH compared AS (
    SELECT t::DATE AS snapshot_date, feature, value, (snapshot_as_of = t)::INT AS is_current
    FROM moments JOIN input_values ON snapshot_as_of IN (t, TIMESTAMP '2024-07-06') WHERE t > TIMESTAMP '2024-07-06'
)
SELECT snapshot_date, feature, avg(value) FILTER (is_current = 0) AS baseline_mean,
    avg(value) FILTER (is_current = 1) AS current_mean, max(abs(difference)) AS ks_distance
FROM (
    SELECT *, sum(is_current) OVER (pair ORDER BY value) / nullif(sum(is_current) OVER pair, 0)
        - sum(1 - is_current) OVER (pair ORDER BY value) / nullif(sum(1 - is_current) OVER pair, 0) AS difference
    FROM compared WINDOW pair AS (PARTITION BY snapshot_date, feature)
) GROUP BY ALL
