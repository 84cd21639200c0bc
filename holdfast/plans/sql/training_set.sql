-- with: training
SELECT * EXCLUDE (folder_id) FROM training
