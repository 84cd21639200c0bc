-- with: counted
WITH active AS (
    SELECT *, min(began) OVER (PARTITION BY member_id) AS first_month
    FROM (SELECT DISTINCT member_id, date_trunc('month', class_ts) AS began FROM counted)
), active_before AS (
    SELECT member_id, began + INTERVAL 1 MONTH AS began, true AS was_active FROM active
)
SELECT strftime(began, '%Y-%m') AS month, count(first_month) AS active_members,
    count(*) FILTER (first_month = began) AS new_members,
    count(first_month) FILTER (was_active) AS continuing_members,
    count(*) FILTER (first_month < began AND was_active IS NULL) AS returning_members,
    count(*) FILTER (first_month IS NULL) AS lapsed_members
FROM active FULL JOIN active_before USING (member_id, began)
WHERE began <= (SELECT t FROM moments) GROUP BY 1
