-- needs: panel_features, panel_cells, matrix_days, unscaled_cells
WITH history AS (
    SELECT feature, avg(cell) AS centre, CASE WHEN min(cell) = max(cell) THEN 1 ELSE stddev_pop(cell) END AS divisor
    FROM panel_features LEFT JOIN (FROM panel_cells WHERE dt < DATE '2024-02-01') USING (feature)
    WHERE first_seen IS NULL OR first_seen < DATE '2024-02-01'
    GROUP BY feature
)
FROM (
    SELECT guid, dt, feature, coalesce((cell - centre) / divisor, 0) AS feature_value
    FROM panel_cells JOIN history USING (feature) JOIN matrix_days USING (guid, dt)
    UNION ALL
    FROM unscaled_cells
)
WHERE dt >= DATE '2024-02-01'
