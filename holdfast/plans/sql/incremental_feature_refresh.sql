-- with: moments = cap_moment, activity
SELECT * EXCLUDE (folder_id, snapshot_as_of) FROM activity JOIN (
    SELECT member_id, CASE count(*) FILTER (received_at < TIMESTAMP '2024-09-14')
            WHEN 0 THEN 'inserted' WHEN count(*) THEN 'carried' ELSE 'updated'
        END AS change
    FROM counted GROUP BY member_id
) USING (member_id)
