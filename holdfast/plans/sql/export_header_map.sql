-- with: upload_records
WITH wanted(file_name, field, names) AS (VALUES
    ('Attendance.csv', 'member_id', ['member_id', 'memberid', 'member']),
    ('Attendance.csv', 'class_ts', ['class_ts', 'datetime', 'checkin_time', 'check_in_time']),
    ('Attendance.csv', 'class_type', ['class_type']),
    ('Members.csv', 'member_id', ['member_id', 'memberid', 'id']),
    ('Members.csv', 'status', ['status', 'membership_status']),
    ('Members.csv', 'plan', ['plan', 'plan_name', 'membership_type']),
    ('Members.csv', 'member_since', ['member_since', 'membersince', 'first_checkin', 'first_seen']),
    ('Members.csv', 'plan_cancel_date', ['plan_cancel_date', 'cancel_date', 'plan_end_date', 'plancanceldate']),
    ('Members.csv', 'plan_end_date', ['plan_end_date', 'membership_end_date', 'end_date', 'planenddate']),
    ('Members.csv', 'first_name', ['first_name', 'firstname', 'first']),
    ('Members.csv', 'last_name', ['last_name', 'lastname', 'last'])
), headers AS (
    SELECT folder_id, file_name, unnest(fields) AS source_header, generate_subscripts(fields, 1) - 1 AS column_index
    FROM upload_records WHERE record_number = 0
), offers AS (
    SELECT *, list_position(names, lower(regexp_replace(
            replace(translate(source_header, '- /', '___'), '__', '_'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'
        ))) AS preference
    FROM headers JOIN wanted USING (file_name) WHERE preference > 0
), cancel_columns AS (
    SELECT folder_id, column_index, 'plan_end_date' AS field FROM offers WHERE offers.field = 'plan_cancel_date'
    QUALIFY row_number() OVER (PARTITION BY folder_id ORDER BY preference, column_index) = 1
), chosen AS (
    SELECT * FROM offers ANTI JOIN cancel_columns USING (folder_id, column_index, field)
    QUALIFY row_number() OVER (PARTITION BY folder_id, file_name, field ORDER BY preference, column_index) = 1
)
SELECT folder_id, file_name, field, source_header, column_index
FROM export_files JOIN wanted USING (file_name) LEFT JOIN chosen USING (folder_id, file_name, field)
