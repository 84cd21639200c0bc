-- with: history
SELECT source, outcome, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM (
    SELECT 'attendance' AS source, CASE
            WHEN coalesce(member_id, '') = '' THEN 'no_member_id'
            WHEN moment IS NULL THEN 'unreadable_time'
            WHEN moment::DATE > DATE '2024-10-01' THEN 'future_moved'
            WHEN coalesce(class_type, '') = '' THEN 'type_defaulted'
            ELSE 'kept'
        END AS outcome
    FROM attendance LEFT JOIN readable_times ON text = class_ts
    UNION ALL SELECT 'memberships', 'no_member_id' FROM memberships WHERE coalesce(member_id, '') = ''
    UNION ALL SELECT 'memberships', CASE
            WHEN place > 1 THEN 'superseded'
            WHEN member_since IS NULL THEN 'since_missing'
            WHEN NOT has_own_since THEN 'since_backfilled'
            ELSE 'kept'
        END
    FROM history
) GROUP BY source, outcome
