-- needs: extract_temperature
SELECT guid, dt, metric_name, nrs, avg_val, (sum(nrs) OVER device_day)::BIGINT AS day_nrs,
       nrs * avg_val / nullif(sum(nrs) OVER device_day, 0) AS contribution
FROM extract_temperature
WHERE dt IS NOT NULL
WINDOW device_day AS (PARTITION BY guid, dt)
