SELECT trained_on, row_number() OVER (PARTITION BY trained_on ORDER BY entry_number, place) - 1 AS slot_index,
    coalesce(name, '') || suffix AS slot_name, coalesce(name, '') AS feature
FROM (
    SELECT trained_on, 0 AS entry_number, generate_subscripts(numeric_features, 1) AS place,
        unnest(numeric_features) AS name, '' AS suffix
    FROM model_archive
    UNION ALL
    SELECT trained_on, entry_number, generate_subscripts(entry.categories, 1), entry.feature,
        concat('_', unnest(entry.categories))
    FROM (
        SELECT trained_on, generate_subscripts(categorical_features, 1) AS entry_number,
            unnest(categorical_features) AS entry
        FROM model_archive
    )
)
