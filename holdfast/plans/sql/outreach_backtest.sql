-- with: eligible
SELECT scored_on, position <= 15 AS shortlisted, count(*) AS members, sum(churned)::BIGINT AS already_churned,
    count(*) FILTER (churned = 0 AND (plan_cancel_date <= horizon OR plan_end_date < horizon)) AS churned_within_30d,
    count(*) FILTER (returned) AS returned_within_30d, returned_within_30d / members AS return_rate
FROM (
    SELECT *, snapshot_as_of + INTERVAL 30 DAY AS horizon, EXISTS (
            SELECT 1 FROM checkins c WHERE c.member_id = e.member_id
                AND class_ts > e.snapshot_as_of AND class_ts <= e.snapshot_as_of + INTERVAL 30 DAY
        ) AS returned
    FROM eligible e WHERE scored_on <= DATE '2024-09-01'
) GROUP BY scored_on, shortlisted
