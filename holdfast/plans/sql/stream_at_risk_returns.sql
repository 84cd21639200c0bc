-- with: checkins, scores
SELECT member_id, scored_on, score, min(class_ts) AS first_return, count(*) AS return_checkins
FROM scores JOIN checkins USING (member_id)
WHERE score > 0.7 AND class_ts > scored_on::TIMESTAMP AND class_ts <= scored_on + INTERVAL 14 DAY GROUP BY ALL
