SELECT file_name, file_name = max(file_name) OVER () AS is_latest, doc IS NOT NULL AS parsed,
    if(json_type(doc, '$.model_type') = 'VARCHAR', doc ->> 'model_type', NULL) AS model_type,
    if(json_type(doc, '$.trained_on') = 'VARCHAR', doc ->> 'trained_on', NULL) AS trained_on,
    try_cast(regexp_extract(doc ->> 'pr_auc', '^[\s\d.eE+-]+$') AS DOUBLE) AS pr_auc,
    try_cast(regexp_extract(doc ->> 'precision_at_top_share', '^[\s\d.eE+-]+$') AS DOUBLE) AS precision_at_top_share,
    try_cast(regexp_extract(doc ->> 'recall_at_top_share', '^[\s\d.eE+-]+$') AS DOUBLE) AS recall_at_top_share,
    if(json_type(doc, '$.features') = 'ARRAY', json_array_length(doc, '$.features'), NULL)::BIGINT AS feature_count
FROM (
    SELECT file_name, if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL)::JSON AS doc
    FROM run_metadata WHERE starts_with(file_name, 'model_metadata_') AND ends_with(file_name, '.json')
)
