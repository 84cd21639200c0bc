-- with: checkins, plan_names
SELECT *, row_number() OVER (
        PARTITION BY folder_id, member_id
        ORDER BY plan_end_date DESC NULLS FIRST, plan_cancel_date DESC NULLS FIRST, member_since DESC NULLS FIRST,
            arrival DESC, plan DESC, status DESC, first_name DESC, last_name DESC, has_own_since DESC
    ) AS place
FROM (
    SELECT m.folder_id, m.member_id, m.arrival, lower(coalesce(m.status, '')) AS status,
        coalesce(m.first_name, '') AS first_name, coalesce(m.last_name, '') AS last_name, p.plan, p.plan_norm,
        cancelled.moment AS plan_cancel_date, ended.moment AS plan_end_date,
        coalesce(joined.moment, f.first_seen) AS member_since, joined.moment IS NOT NULL AS has_own_since
    FROM raw_memberships m
    JOIN plan_names p ON p.plan = coalesce(m.plan, '')
    LEFT JOIN readable_times cancelled ON cancelled.text = m.plan_cancel_date
    LEFT JOIN readable_times ended ON ended.text = m.plan_end_date
    LEFT JOIN readable_times joined ON joined.text = m.member_since
    LEFT JOIN (SELECT folder_id, member_id, min(class_ts) AS first_seen FROM checkins GROUP BY ALL) f
        ON f.folder_id = m.folder_id AND f.member_id = m.member_id
    WHERE m.member_id <> ''
)
