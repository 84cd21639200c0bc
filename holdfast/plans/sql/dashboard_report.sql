-- with: training, run_metadata_read
SELECT *, (SELECT t::DATE FROM moments) AS snapshot_date FROM (
    SELECT 'tenure' AS section, tenure_bucket AS label, count(*)::DOUBLE AS value FROM features GROUP BY tenure_bucket
    UNION ALL SELECT 'plan', plan_norm, count(*) FROM features GROUP BY plan_norm
    UNION ALL SELECT 'kpi', 'positive_rate', avg(churned) FROM training
    UNION ALL SELECT 'kpi', 'pr_auc', max(pr_auc) FROM run_metadata_read WHERE is_latest
    UNION ALL SELECT 'kpi', 'precision_at_top_share', max(precision_at_top_share) FROM run_metadata_read WHERE is_latest
)
