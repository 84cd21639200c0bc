-- Every record of every export file as a list of fields; record 0 is the header.
SELECT folder_id, file_name, record_number - 1 AS record_number,
    list_transform(
        regexp_extract_all(regexp_replace(record, '\r?\n$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM (
    SELECT folder_id, file_name, unnest(records) AS record, generate_subscripts(records, 1) AS record_number
    FROM (
        SELECT *, list_filter(
                regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(10), '(?:[^"\n]|"[^"]*")*\n'),
                lambda line: NOT regexp_full_match(line, '\r?\n')
            ) AS records
        FROM export_files WHERE file_name IN ('Attendance.csv', 'Members.csv')
    )
)
