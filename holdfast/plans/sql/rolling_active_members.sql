-- with: checkins
WITH calendar AS (
    SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-10-01', INTERVAL 1 DAY))::DATE AS day
), reach AS (
    SELECT member_id, visited + age::INT AS day, age, checkins FROM (
        SELECT member_id, class_ts::DATE AS visited, count(*) AS checkins, unnest(range(84)) AS age
        FROM checkins GROUP BY member_id, visited
    )
)
SELECT day,
    count(DISTINCT member_id) FILTER (age < 1) AS active_1d, count(DISTINCT member_id) FILTER (age < 7) AS active_7d,
    count(DISTINCT member_id) FILTER (age < 28) AS active_28d, count(DISTINCT member_id) AS active_84d,
    coalesce(sum(checkins) FILTER (age < 28), 0)::BIGINT AS checkins_28d
FROM calendar LEFT JOIN reach USING (day) GROUP BY day
