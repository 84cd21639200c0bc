-- with: checkins
SELECT received_date, coalesce(clean, 0) AS clean_rows, landed - clean_rows AS rejected_rows,
    coalesce(visitors, 0) AS members, oldest_class_ts
FROM (SELECT received_at::DATE AS received_date, count(*) AS landed FROM attendance GROUP BY ALL) LEFT JOIN (
    SELECT received_at::DATE AS received_date, count(*) AS clean, count(DISTINCT member_id) AS visitors,
        min(class_ts) AS oldest_class_ts
    FROM checkins GROUP BY ALL
) USING (received_date)
