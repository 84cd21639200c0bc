-- with: features
SELECT * EXCLUDE (folder_id) FROM features
