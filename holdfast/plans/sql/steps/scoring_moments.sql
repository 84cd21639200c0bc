SELECT DISTINCT 0 AS folder_id, scored_on::TIMESTAMP AS t FROM external_scores
