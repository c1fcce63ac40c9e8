-- needs: extracted_rows
SELECT dataset, count(guid) AS n_rows, count(DISTINCT guid) AS n_devices, min(dt) AS first_dt, max(dt) AS last_dt,
       sum(measure) AS measure_total
FROM (SELECT unnest(['sw_usage', 'web_usage', 'temp', 'cpu_util', 'power']) AS dataset)
LEFT JOIN extracted_rows USING (dataset)
GROUP BY dataset
