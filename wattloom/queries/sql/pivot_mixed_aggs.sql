-- needs: extract_temperature
WITH cells AS (
    FROM (
        SELECT guid, dt, 'metric_name_' || metric_name AS feature, avg(avg_val) AS cell FROM extract_temperature GROUP BY ALL
        UNION ALL
        SELECT guid, dt, 'temp_event_name_' || temp_event_name, max(avg_val) FROM extract_temperature GROUP BY ALL
        UNION ALL
        SELECT guid, dt, 'temp_attribute_metric_level1_' || temp_attribute_metric_level1, count(avg_val)
        FROM extract_temperature GROUP BY ALL
    )
    WHERE dt IS NOT NULL AND feature IS NOT NULL AND cell IS NOT NULL
)
SELECT guid, dt, feature, coalesce(cell, 0) AS feature_value
FROM (SELECT *, unnest((SELECT list(DISTINCT feature) FROM cells)) AS feature FROM (SELECT DISTINCT guid, dt FROM cells))
LEFT JOIN cells USING (guid, dt, feature)
