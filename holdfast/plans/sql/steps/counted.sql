-- with: checkins, moments
SELECT * FROM checkins JOIN moments USING (folder_id) WHERE class_ts <= t
