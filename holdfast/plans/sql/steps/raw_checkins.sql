SELECT 0 AS folder_id, member_id, class_ts, class_type, received_at FROM attendance
