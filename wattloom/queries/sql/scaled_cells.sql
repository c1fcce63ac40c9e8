-- needs: panel_cells, panel_scaler
SELECT guid, dt, feature, coalesce((cell - feature_mean) / divisor, 0) AS feature_value
FROM panel_cells JOIN panel_scaler USING (feature)
