-- with: upload_values
SELECT folder_id, record_number AS arrival, by_field['member_id'] AS member_id, by_field['status'] AS status,
    by_field['plan'] AS plan, by_field['member_since'] AS member_since,
    by_field['plan_cancel_date'] AS plan_cancel_date, by_field['plan_end_date'] AS plan_end_date,
    by_field['first_name'] AS first_name, by_field['last_name'] AS last_name
FROM upload_values WHERE file_name = 'Members.csv'
