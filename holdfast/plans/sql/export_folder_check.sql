-- with: export_attendance_load
WITH lacking AS (
    SELECT folder_id, file_name, string_agg(field, ',' ORDER BY field) AS missing
    FROM export_header_map WHERE column_index IS NULL AND field IN ('member_id', 'class_ts') GROUP BY ALL
), folders AS (
    SELECT folder_id, bool_or(file_name = 'Attendance.csv') AS has_log,
        bool_or(file_name = 'Members.csv') AS has_roster,
        max(missing) FILTER (file_name = 'Attendance.csv') AS log_lacks,
        max(missing) FILTER (file_name = 'Members.csv') AS roster_lacks
    FROM export_files LEFT JOIN lacking USING (folder_id, file_name) GROUP BY ALL
)
SELECT folder_id,
    CASE
        WHEN NOT has_log THEN 'no_attendance_file'
        WHEN log_lacks IS NOT NULL THEN 'attendance_columns_missing'
        WHEN roster_lacks IS NOT NULL THEN 'roster_id_missing'
        WHEN folder_id NOT IN (SELECT folder_id FROM export_attendance_load) THEN 'no_valid_checkins'
        ELSE 'ok'
    END AS verdict,
    if(has_log, coalesce(log_lacks, roster_lacks, ''), '') AS missing_columns, has_roster
FROM folders
