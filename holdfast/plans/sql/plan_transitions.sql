-- with: history
WITH distinct_memberships AS (
    SELECT member_id, min(place) AS rank, arg_min(plan_norm, place) AS to_plan
    FROM history GROUP BY member_id, plan_end_date, plan_cancel_date, member_since
)
SELECT from_plan, to_plan, count(*) AS transitions, count(DISTINCT member_id) AS members,
    count(*) / sum(count(*)) OVER (PARTITION BY from_plan) AS share
FROM (SELECT *, lag(to_plan) OVER (PARTITION BY member_id ORDER BY rank DESC) AS from_plan FROM distinct_memberships)
WHERE from_plan IS NOT NULL GROUP BY from_plan, to_plan
