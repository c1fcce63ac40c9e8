-- needs: daily_temperature, extract_temperature, stream_daily_power
SELECT guid, dt, temp_avg, mean AS power_mean, temp_rows, n_rows AS power_rows
FROM daily_temperature
JOIN stream_daily_power USING (guid, dt)
JOIN (SELECT guid, dt, count(*) AS temp_rows FROM extract_temperature GROUP BY ALL) USING (guid, dt)
