SELECT 0 AS folder_id, unnest(generate_series(TIMESTAMP '2024-07-06', TIMESTAMP '2024-09-28', INTERVAL 7 DAY)) AS t
