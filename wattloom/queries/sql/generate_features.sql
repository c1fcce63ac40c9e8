-- needs: panel_features, device_encoder_fit, matrix_days, feature_matrix
WITH ordered AS (
    SELECT feature, (row_number() OVER (ORDER BY block, feature) - 1)::INT AS column_index,
           (SELECT count(*) FROM matrix_days) AS n_rows
    FROM (
        SELECT block, feature FROM panel_features
        UNION ALL SELECT 9 + column_index, feature FROM device_encoder_fit
        UNION ALL VALUES (8, 'power_mean'), (1000000, 'day_of_week'), (1000001, 'month_of_year')
    )
)
SELECT feature, column_index, n_rows,
       CASE WHEN count(feature_value) < n_rows THEN 0 ELSE min(feature_value) END AS min_value,
       coalesce(max(feature_value), 0) AS max_value, coalesce(sum(feature_value * feature_value), 0) AS sum_squares
FROM ordered LEFT JOIN feature_matrix USING (feature)
WHERE n_rows > 0
GROUP BY feature, column_index, n_rows
