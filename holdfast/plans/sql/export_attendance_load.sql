-- with: raw_checkins = uploaded_checkins, raw_memberships = uploaded_memberships, checkins
SELECT folder_id, member_id, class_ts, class_type FROM checkins
