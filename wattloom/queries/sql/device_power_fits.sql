-- needs: measured_days, cpu_normalized
SELECT guid, count(*) AS n_days, regr_slope(power_mean, norm_usage) AS slope,
       regr_intercept(power_mean, norm_usage) AS intercept, regr_r2(power_mean, norm_usage) AS r2
FROM measured_days JOIN cpu_normalized USING (guid, dt)
WHERE norm_usage IS NOT NULL
GROUP BY guid
HAVING count(*) >= 5 AND max(norm_usage) - min(norm_usage) > 0.000001 AND max(power_mean) - min(power_mean) > 0.000001
