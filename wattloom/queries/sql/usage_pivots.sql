-- needs: usage_cells
SELECT kind, block, guid, dt, level_name, feature, coalesce(duration_ms, 0) AS duration_ms
FROM (SELECT DISTINCT kind, guid, dt FROM usage_cells)
JOIN (SELECT DISTINCT kind, block, level_name, feature FROM usage_cells) USING (kind)
LEFT JOIN (SELECT guid, dt, feature, duration_ms FROM usage_cells) USING (guid, dt, feature)
