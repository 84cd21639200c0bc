-- with: roster_ingest
SELECT * FROM roster_ingest
JOIN (SELECT member_id, count(*) AS rows_seen, max(received_at) AS last_received_at FROM memberships GROUP BY ALL)
    USING (member_id)
