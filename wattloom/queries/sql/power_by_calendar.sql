-- needs: measured_days, chassis_portable, calendar_features
SELECT portable, month_of_year, day_of_week, count(*) AS n_days, count(DISTINCT guid) AS n_devices,
       avg(power_mean) AS mean_power, stddev_pop(power_mean) AS power_deviation
FROM measured_days JOIN calendar_features USING (guid, dt) JOIN chassis_portable USING (guid)
GROUP BY ALL
