-- needs: panel_features, panel_cells
SELECT *, CASE WHEN deviation = 0 THEN 1 ELSE deviation END AS divisor
FROM (
    SELECT feature, count(cell) AS n_values, avg(cell) AS feature_mean,
           CASE WHEN min(cell) = max(cell) THEN 0 ELSE stddev_pop(cell) END AS deviation
    FROM panel_features LEFT JOIN panel_cells USING (feature)
    GROUP BY feature
)
