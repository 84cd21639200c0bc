-- with: readable_times
SELECT folder_id, member_id, received_at,
    least(moment::DATE, DATE '2024-10-01') + moment::TIME AS class_ts,
    coalesce(nullif(class_type, ''), 'CrossFit') AS class_type
FROM raw_checkins JOIN readable_times ON text = raw_checkins.class_ts
WHERE member_id <> ''
