-- needs: measured_days, attribute_levels
SELECT attribute, level_name, count(DISTINCT guid) AS n_devices, count(*) AS n_days, avg(power_mean) AS mean_power,
       median(power_mean) AS median_power
FROM measured_days JOIN attribute_levels USING (guid)
GROUP BY ALL
