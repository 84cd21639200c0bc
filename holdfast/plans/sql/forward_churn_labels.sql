-- with: moments = settled_moment, forward_labelled
SELECT * EXCLUDE (snapshot_date) FROM forward_labelled
