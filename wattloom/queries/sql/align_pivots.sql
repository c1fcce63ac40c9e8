-- needs: usage_cells
SELECT guid, dt, feature, coalesce(duration_ms, 0) AS duration_ms
FROM (
    SELECT *, unnest((SELECT list(DISTINCT feature) FROM usage_cells)) AS feature
    FROM (SELECT DISTINCT guid, dt FROM usage_cells)
) LEFT JOIN usage_cells USING (guid, dt, feature)
