-- needs: extract_temperature
SELECT guid, dt, coalesce(sum(nrs * avg_val) / nullif(sum(nrs), 0), 0) AS temp_avg
FROM extract_temperature
WHERE dt IS NOT NULL
GROUP BY guid, dt
