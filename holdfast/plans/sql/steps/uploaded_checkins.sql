-- with: upload_values
SELECT folder_id, by_field['member_id'] AS member_id, by_field['class_ts'] AS class_ts,
    by_field['class_type'] AS class_type, NULL::TIMESTAMP AS received_at
FROM upload_values WHERE file_name = 'Attendance.csv'
