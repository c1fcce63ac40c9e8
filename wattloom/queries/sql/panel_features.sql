-- needs: usage_cells
SELECT block, feature, min(dt) AS first_seen FROM usage_cells GROUP BY ALL
UNION ALL VALUES (3, 'temp_avg', NULL), (6, 'cpu_norm_usage', NULL), (7, 'nrs', NULL)
