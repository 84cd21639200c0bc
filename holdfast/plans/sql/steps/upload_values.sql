-- with: upload_records, export_header_map
SELECT folder_id, file_name, record_number, map(list(field), list(fields[column_index + 1])) AS by_field
FROM upload_records JOIN export_header_map USING (folder_id, file_name)
WHERE record_number > 0 GROUP BY ALL
