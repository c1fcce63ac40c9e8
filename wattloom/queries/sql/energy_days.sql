-- needs: device_clean, chassis_portable
SELECT guid, dt, coalesce(cpu_family, 'Unknown') AS cpu_family, coalesce(portable, 0) AS portable,
       coalesce(countryname_normalized, 'Unknown') AS country, own_watts,
       coalesce(hours, 0) AS measured_hours, coalesce(hours * own_watts / 1000, 0) AS measured_kwh,
       greatest(on_hours - coalesce(hours, 0), 0) AS unmetered_hours
FROM (
    SELECT guid, dt, sum(nrs * mean) / sum(nrs) AS own_watts,
           sum(nrs * if(isfinite(sample_seconds) AND sample_seconds > 0, sample_seconds, 5)) / 3600 AS hours
    FROM package_power LEFT JOIN power_sampling USING (guid)
    WHERE nrs > 0 AND isfinite(mean) AND mean >= 0 GROUP BY ALL
)
FULL JOIN (SELECT guid, dt, max(on_hours) AS on_hours FROM device_uptime WHERE on_hours BETWEEN 0 AND 24 GROUP BY ALL)
USING (guid, dt)
LEFT JOIN device_clean USING (guid)
LEFT JOIN chassis_portable USING (guid)
WHERE guid IS NOT NULL AND dt IS NOT NULL
