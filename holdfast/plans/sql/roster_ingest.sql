-- with: roster
SELECT * EXCLUDE (folder_id) FROM roster
