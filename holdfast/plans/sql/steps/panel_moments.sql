SELECT 0 AS folder_id, unnest(generate_series(TIMESTAMP '2023-09-30', TIMESTAMP '2024-08-31', INTERVAL 28 DAY)) AS t
