-- with: checkins
SELECT class_ts::DATE AS class_date, lower(class_type) AS class_type, count(*) FILTER (NOT is_late) AS checkins,
    count(DISTINCT member_id) FILTER (NOT is_late) AS members, count(*) FILTER (is_late) AS late_checkins
FROM (SELECT *, received_at > class_ts + INTERVAL 168 HOUR AS is_late FROM checkins) GROUP BY 1, 2
