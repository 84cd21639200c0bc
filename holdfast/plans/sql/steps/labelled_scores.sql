-- with: scores, roster
SELECT member_id, scored_on, score,
    coalesce(plan_cancel_date <= scored_on::TIMESTAMP OR plan_end_date < scored_on::TIMESTAMP, false)::INT AS churned
FROM scores LEFT JOIN roster USING (member_id)
WHERE plan_norm IS DISTINCT FROM 'Coach/Staff'
