-- with: moments = usual_and_settled_moments, input_values
WITH fitted AS (
    SELECT feature, avg(value) AS mean, coalesce(nullif(stddev_pop(value), 0), 1) AS deviation
    FROM input_values WHERE snapshot_as_of = DATE '2024-08-31' GROUP BY feature
), scaled AS (
    SELECT member_id, map(list(feature), list((value - mean) / deviation)) AS z
    FROM input_values LEFT JOIN fitted USING (feature) WHERE snapshot_as_of = (SELECT t FROM usual) GROUP BY member_id
)
SELECT member_id, z['days_since_last_checkin'] AS z_days_since_last_checkin,
    z['attend_recent_28'] AS z_attend_recent_28, z['attend_prior_29_84'] AS z_attend_prior_29_84,
    z['lifetime_attend'] AS z_lifetime_attend, z['tenure_days'] AS z_tenure_days
FROM scaled
