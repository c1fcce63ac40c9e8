-- needs: extract_app_usage, extract_web_usage, extract_temperature, cpu_normalized, daily_power
SELECT 'sw_usage' AS dataset, guid, dt, frgnd_proc_duration_ms::DOUBLE AS measure, frgnd_proc_duration_ms AS duration_ms
FROM extract_app_usage
UNION ALL SELECT 'web_usage', guid, dt, duration_ms, duration_ms FROM extract_web_usage
UNION ALL SELECT 'temp', guid, dt, avg_val, duration_ms FROM extract_temperature
UNION ALL SELECT 'cpu_util', guid, dt, norm_usage, NULL FROM cpu_normalized
UNION ALL SELECT 'power', guid, dt, mean, NULL FROM daily_power
