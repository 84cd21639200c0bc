-- with: moments = cap_moment, activity
SELECT * EXCLUDE (folder_id, snapshot_as_of) FROM activity
