-- with: raw_memberships
SELECT plan, membership_rows,
    CASE
        WHEN name IN ('coach', 'staff', 'vip staff') THEN 'Coach/Staff'
        WHEN contains(name, 'unlimited') OR (contains(name, 'vip') AND NOT contains(name, 'coach')) THEN 'Unlimited'
        WHEN regexp_matches(name, '/month|classes / month|5x|6x|8x|12x')
            OR regexp_matches(name, '(^|[^\pL\pN_])\p{Nd}+[\s\v\x{85}\pZ]*x($|[^\pL\pN_])') THEN 'Limited'
        ELSE 'Other'
    END AS plan_norm,
    CASE
        WHEN regexp_matches(name, 'coach|staff|owner|comp') THEN 'Coach/Staff'
        WHEN contains(name, 'unlimited') THEN 'Unlimited'
        WHEN regexp_matches(
            name, '(^|[^\pL\pN_])\p{Nd}+[\s\v\x{85}\pZ]*(x|visits?|class(es)?|sessions?)($|[^\pL\pN_])'
        ) THEN 'Limited'
        ELSE 'Other'
    END AS keyword_class
FROM (
    SELECT *, lower(regexp_replace(plan, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS name
    FROM (SELECT coalesce(plan, '') AS plan, count(*) AS membership_rows FROM raw_memberships GROUP BY 1)
)
