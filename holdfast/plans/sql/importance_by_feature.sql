-- with: feature_slot_map
SELECT trained_on, feature,
    sum(if(isfinite(slot_importances[slot_index + 1]), slot_importances[slot_index + 1], 0)) AS importance,
    0::DOUBLE AS importance_std,
    row_number() OVER (PARTITION BY trained_on ORDER BY importance DESC, feature) AS position
FROM feature_slot_map JOIN model_archive USING (trained_on)
WHERE slot_index < length(slot_importances) GROUP BY trained_on, feature
