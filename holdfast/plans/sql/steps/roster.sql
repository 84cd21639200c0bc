-- with: history
SELECT folder_id, member_id, status, first_name, last_name, plan, plan_norm,
    plan_cancel_date, plan_end_date, member_since
FROM history WHERE place = 1
