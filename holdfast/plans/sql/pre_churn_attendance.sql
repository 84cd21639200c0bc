-- with: training
WITH member_weeks AS (
    SELECT *, left_at - to_days(7 * (weeks_before - 1)) AS week_end FROM (
        SELECT member_id, plan_norm, first_seen, least(plan_cancel_date, plan_end_date) AS left_at,
            unnest(range(1, 13)) AS weeks_before
        FROM training WHERE churned = 1
    ) WHERE first_seen < week_end
)
SELECT plan_norm, weeks_before, count(DISTINCT w.member_id) AS members, count(DISTINCT c.member_id) AS active_members,
    count(class_ts) AS checkins, count(class_ts) / members AS checkins_per_member
FROM member_weeks w LEFT JOIN checkins c
    ON c.member_id = w.member_id AND class_ts >= week_end - INTERVAL 7 DAY AND class_ts < week_end
GROUP BY plan_norm, weeks_before
