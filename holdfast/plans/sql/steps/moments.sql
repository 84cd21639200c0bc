-- with: checkins
SELECT folder_id, least(max(class_ts)::DATE, DATE '2024-09-28')::TIMESTAMP AS t FROM checkins GROUP BY ALL
