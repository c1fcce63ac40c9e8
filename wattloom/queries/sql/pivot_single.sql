-- needs: extract_web_usage
WITH cells AS (
    SELECT guid, dt, 'browser_' || browser AS feature, sum(duration_ms)::BIGINT AS duration_ms
    FROM extract_web_usage WHERE dt IS NOT NULL AND browser IS NOT NULL GROUP BY ALL
)
SELECT guid, dt, feature, coalesce(duration_ms, 0) AS duration_ms
FROM (SELECT *, unnest((SELECT list(DISTINCT feature) FROM cells)) AS feature FROM (SELECT DISTINCT guid, dt FROM cells))
LEFT JOIN cells USING (guid, dt, feature)
