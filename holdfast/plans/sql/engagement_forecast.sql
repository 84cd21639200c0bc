-- with: checkins
WITH RECURSIVE monthly AS (
    SELECT member_id, date_diff('month', DATE '2023-01-01', class_ts::DATE) AS number, count(*) AS visits
    FROM checkins GROUP BY ALL
), states AS (
    SELECT member_id, number,
        CASE
            WHEN visits >= 12 THEN 'heavy' WHEN visits >= 5 THEN 'regular' WHEN visits >= 1 THEN 'light' ELSE 'idle'
        END AS state,
        lead(state) OVER (PARTITION BY member_id ORDER BY number) AS next_state
    FROM (SELECT member_id, unnest(range(greatest(min(number), 0), 20)) AS number FROM monthly GROUP BY member_id)
    LEFT JOIN monthly USING (member_id, number)
), all_states AS (
    SELECT unnest(['idle', 'light', 'regular', 'heavy']) AS state
), chances AS (
    SELECT state, coalesce(next_state, state) AS next_state,
        count(*) / sum(count(*)) OVER (PARTITION BY state) AS chance
    FROM all_states LEFT JOIN (SELECT * FROM states WHERE number < 19) USING (state) GROUP BY 1, 2
), steps AS (
    SELECT 0 AS months_ahead, state, count(*)::DOUBLE AS members FROM states WHERE number = 19 GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, next_state, sum(members * chance) FROM steps JOIN chances USING (state)
    WHERE months_ahead < 12 GROUP BY ALL
)
SELECT months_ahead, state, coalesce(members, 0) AS expected_members
FROM (SELECT state, unnest(range(13)) AS months_ahead FROM all_states) LEFT JOIN steps USING (months_ahead, state)
