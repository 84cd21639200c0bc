-- with: raw_checkins = uploaded_checkins, raw_memberships = uploaded_memberships, roster
SELECT * FROM roster
