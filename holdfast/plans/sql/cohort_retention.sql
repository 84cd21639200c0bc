-- with: counted, roster
WITH cohorts AS (
    SELECT member_id, date_trunc('month', member_since) AS joined, count(*) OVER (PARTITION BY joined) AS total_members
    FROM roster WHERE member_since IS NOT NULL
)
SELECT strftime(joined, '%Y-%m') AS cohort_month, strftime(class_ts, '%Y-%m') AS attendance_month,
    count(DISTINCT member_id) AS retained_members, total_members, retained_members / total_members AS retention_rate,
    date_diff('month', joined, class_ts) AS months_since_join
FROM counted JOIN cohorts USING (member_id) GROUP BY cohort_month, attendance_month, total_members, months_since_join
