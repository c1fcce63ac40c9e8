-- needs: extracted_rows
SELECT dataset, dt, count(*) AS n_rows, count(DISTINCT guid) AS n_devices, sum(duration_ms)::BIGINT AS duration_ms
FROM extracted_rows
WHERE dataset IN ('sw_usage', 'web_usage', 'temp')
GROUP BY dataset, dt
