-- with: counted
WITH weeks AS (
    SELECT *, monday - 7 * row_number() OVER (PARTITION BY member_id ORDER BY monday)::INT AS run
    FROM (SELECT DISTINCT member_id, t, date_trunc('week', class_ts)::DATE AS monday FROM counted)
), runs AS (
    SELECT member_id, count(*) AS length, min(monday) AS began,
        max(monday) >= date_trunc('week', t)::DATE - 7 AS is_current
    FROM weeks GROUP BY member_id, t, run
)
SELECT member_id, sum(length)::BIGINT AS active_weeks, count(*) AS streaks, max(length) AS longest_streak_weeks,
    first(began ORDER BY length DESC, began DESC) AS longest_streak_start,
    max(if(is_current, length, 0)) AS current_streak_weeks
FROM runs GROUP BY member_id
