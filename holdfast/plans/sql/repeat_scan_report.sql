-- with: checkins
SELECT strftime(class_ts, '%Y-%m') AS month, count(*) AS checkins, count(*) FILTER (gap = 0) AS exact_copies,
    count(*) FILTER (gap BETWEEN 1 AND 300) AS rescans, count(*) FILTER (gap <= 300) / count(*) AS repeated_share
FROM (
    SELECT class_ts, lag(class_ts) OVER (PARTITION BY member_id, class_ts::DATE ORDER BY class_ts) AS earlier,
        date_sub('second', earlier, class_ts) AS gap
    FROM checkins
) GROUP BY 1
