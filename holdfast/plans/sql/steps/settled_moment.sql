SELECT 0 AS folder_id, TIMESTAMP '2024-08-31' AS t
