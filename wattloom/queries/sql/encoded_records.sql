-- needs: accepted_records, record_levels, record_numbers, device_number_fit
SELECT guid, update_id, attribute || '_' || fitted AS feature, (level_name = fitted)::DOUBLE AS feature_value,
       true AS is_indicator
FROM record_levels
JOIN (SELECT DISTINCT attribute, level_name AS fitted FROM record_levels WHERE update_id IS NULL) USING (attribute)
UNION ALL
SELECT guid, update_id, 'age_category', age_code, false FROM accepted_records
UNION ALL
SELECT guid, update_id, attribute,
       coalesce((coalesce(digits, fill_value)::DOUBLE - feature_mean) / coalesce(nullif(deviation, 0), 1), 0), false
FROM record_numbers LEFT JOIN device_number_fit USING (attribute)
