-- with: roster
WITH ids AS (
    SELECT member_id, count(class_ts) AS checkins, max(class_ts) AS last_checkin, count(plan) > 0 AS on_roster,
        ltrim(lower(regexp_replace(member_id, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')), '0') AS plain_id
    FROM checkins FULL JOIN roster USING (member_id) GROUP BY member_id
), owners AS (
    SELECT * FROM ids WHERE on_roster AND plain_id <> '' QUALIFY count(*) OVER (PARTITION BY plain_id) = 1
)
SELECT ids.member_id AS logged_id, owners.member_id AS roster_id, ids.checkins, ids.last_checkin,
    owners.last_checkin IS NULL OR ids.last_checkin > owners.last_checkin AS hides_latest_visit
FROM ids JOIN owners USING (plain_id) WHERE NOT ids.on_roster
