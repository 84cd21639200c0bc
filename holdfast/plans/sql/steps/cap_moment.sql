SELECT 0 AS folder_id, TIMESTAMP '2024-09-28' AS t
