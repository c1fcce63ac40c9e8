-- needs: record_levels, device_number_fit, ordinal_encode
WITH features AS (
    SELECT block, attribute, level_name, attribute || '_' || level_name AS feature, count(*) AS n_devices
    FROM record_levels WHERE update_id IS NULL GROUP BY ALL
    UNION ALL
    SELECT block, attribute, '', attribute, (SELECT count(*) FROM ordinal_encode)
    FROM (VALUES (7, 'age_category'), (8, 'ram'), (9, 'num_cores'), (10, 'screensize_category')) AS t(block, attribute)
)
SELECT feature, attribute, (row_number() OVER (ORDER BY block, level_name = 'None', level_name) - 1)::INT AS column_index,
       n_devices, fill_value, n_filled, feature_mean, deviation
FROM features LEFT JOIN device_number_fit USING (attribute)
