-- with: usual = moments, settled_moment
SELECT * FROM usual UNION SELECT * FROM settled_moment
