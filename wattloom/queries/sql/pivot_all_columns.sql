-- needs: extract_web_usage
WITH cells AS (
    SELECT guid, dt, feature, median(duration_ms::DOUBLE) AS cell
    FROM (
        SELECT *, unnest(['browser_' || browser, 'web_parent_category_' || web_parent_category,
                          'web_sub_category_' || web_sub_category]) AS feature
        FROM extract_web_usage
    )
    WHERE dt IS NOT NULL AND feature IS NOT NULL AND duration_ms IS NOT NULL
    GROUP BY ALL
)
SELECT guid, dt, feature, coalesce(cell, 0) AS feature_value
FROM (SELECT *, unnest((SELECT list(DISTINCT feature) FROM cells)) AS feature FROM (SELECT DISTINCT guid, dt FROM cells))
LEFT JOIN cells USING (guid, dt, feature)
