-- with: roster_ingest
SELECT r.*, CASE
        WHEN f.member_id IS NULL THEN 'inserted'
        WHEN [r.status, r.first_name, r.last_name, r.plan] = [f.status, f.first_name, f.last_name, f.plan]
            AND r.plan_cancel_date IS NOT DISTINCT FROM f.plan_cancel_date
            AND r.plan_end_date IS NOT DISTINCT FROM f.plan_end_date
            AND r.member_since IS NOT DISTINCT FROM f.member_since THEN 'unchanged'
        ELSE 'updated'
    END AS change
FROM roster_ingest r LEFT JOIN (
    SELECT * FROM history WHERE arrival < TIMESTAMP '2024-07-01'
    QUALIFY place = min(place) OVER (PARTITION BY member_id)
) f ON f.member_id = r.member_id
