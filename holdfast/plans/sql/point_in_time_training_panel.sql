-- with: moments = panel_moments, counted = counted_as_known, forward_labelled
SELECT * EXCLUDE (leave_date) FROM forward_labelled
