-- with: checkins
SELECT member_id, class_ts, class_type FROM checkins
