SELECT DISTINCT member_id, scored_on, score,
    printf('%.2f', abs(least(greatest(score, 0), 1))) AS risk_score,
    CASE WHEN score <= 0.3 THEN 1 WHEN score <= 0.5 THEN 2 WHEN score <= 0.7 THEN 3 ELSE 4 END AS tier_level,
    ['Low', 'Medium', 'High', 'Very High'][tier_level] AS risk_tier
FROM external_scores WHERE isfinite(score)
