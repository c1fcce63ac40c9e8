-- needs: matrix_days, encoded_records
-- The matrix's target, calendar and device cells, without the indicators that are 0.
SELECT guid, dt, unnest(['power_mean', 'day_of_week', 'month_of_year']) AS feature,
       unnest([power_mean, isodow(dt) - 1, month(dt)]) AS feature_value
FROM matrix_days
UNION ALL
SELECT guid, dt, feature, feature_value
FROM matrix_days JOIN encoded_records USING (guid)
WHERE update_id IS NULL AND NOT (is_indicator AND feature_value = 0)
