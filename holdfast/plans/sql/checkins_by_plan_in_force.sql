-- with: history
SELECT month, plan_in_force, count(*) AS checkins, count(DISTINCT member_id) AS members FROM (
    SELECT member_id, strftime(class_ts, '%Y-%m') AS month, coalesce(
            (
                SELECT arg_max(plan_norm, place) FROM history h
                WHERE h.member_id = c.member_id AND c.class_ts::DATE BETWEEN member_since::DATE
                    AND coalesce(plan_end_date, plan_cancel_date, TIMESTAMP '9999-01-01')::DATE
            ),
            if(member_id IN (SELECT member_id FROM history), 'Uncovered', 'Not on roster')
        ) AS plan_in_force
    FROM checkins c
) GROUP BY ALL
