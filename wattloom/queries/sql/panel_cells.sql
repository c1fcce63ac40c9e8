-- needs: daily_panel, panel_features, usage_pivots
SELECT guid, dt, feature,
       CASE feature WHEN 'temp_avg' THEN temp_avg WHEN 'cpu_norm_usage' THEN cpu_norm_usage WHEN 'nrs' THEN nrs
                    ELSE duration_ms END AS cell
FROM (SELECT *, unnest((SELECT list(feature) FROM panel_features)) AS feature FROM daily_panel)
LEFT JOIN usage_pivots USING (guid, dt, feature)
