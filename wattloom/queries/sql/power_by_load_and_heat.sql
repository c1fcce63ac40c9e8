-- needs: measured_days, cpu_normalized, daily_temperature
SELECT TRY_CAST(floor(round(norm_usage, 6) / 50) * 50 AS BIGINT) AS usage_from,
       TRY_CAST(floor(round(temp_avg, 6) / 5) * 5 AS BIGINT) AS temp_from,
       count(*) AS n_days, count(DISTINCT guid) AS n_devices,
       avg(power_mean) AS mean_power, min(power_mean) AS min_power, max(power_mean) AS max_power
FROM measured_days JOIN cpu_normalized USING (guid, dt) JOIN daily_temperature USING (guid, dt)
WHERE norm_usage IS NOT NULL
GROUP BY ALL
