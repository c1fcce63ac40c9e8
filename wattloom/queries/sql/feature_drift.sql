-- needs: panel_cells, panel_scaler
WITH months AS (
    SELECT date_trunc('month', dt)::DATE AS month_start, feature, count(*) AS n_days, count(cell) AS n_values,
           avg(cell) AS month_mean
    FROM panel_cells GROUP BY ALL
)
SELECT later.*, (later.month_mean - earlier.month_mean) / divisor AS shift
FROM months later
JOIN panel_scaler USING (feature)
LEFT JOIN months earlier ON earlier.feature = later.feature AND earlier.month_start = later.month_start - INTERVAL 1 MONTH
