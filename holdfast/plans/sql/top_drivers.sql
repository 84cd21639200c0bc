-- with: weekly_moments, importance_by_feature
SELECT requested_date, position, trained_on, feature, importance
FROM importance_by_feature JOIN (
    SELECT t::DATE AS requested_date, if(
            t::DATE IN (SELECT trained_on FROM importance_by_feature),
            t::DATE,
            (SELECT max(trained_on) FROM importance_by_feature)
        ) AS trained_on
    FROM weekly_moments
) USING (trained_on) WHERE position <= 5
