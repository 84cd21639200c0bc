-- with: moments = usual_and_settled_moments, training
WITH fitted AS (
    SELECT list_sort(list(DISTINCT 'tenure_bucket_' || tenure_bucket))
        || list_sort(list(DISTINCT 'plan_norm_' || plan_norm)) AS slots
    FROM training WHERE snapshot_as_of = DATE '2024-08-31'
)
SELECT member_id, list_transform(slots, lambda slot: list_contains(own, slot)::INT) AS encoded,
    list_filter(slots, lambda slot: list_contains(own, slot)) AS active_slots
FROM (
    SELECT member_id, ['tenure_bucket_' || tenure_bucket, 'plan_norm_' || plan_norm] AS own,
        (SELECT coalesce(slots, []) FROM fitted) AS slots
    FROM features WHERE snapshot_as_of = (SELECT t FROM usual)
)
