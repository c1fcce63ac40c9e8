-- needs: cohort_filter, device_clean, chassis_portable
SELECT coalesce(countryname_normalized, 'Unknown') AS country, coalesce(portable, 0) AS portable,
       date_trunc('month', dt)::DATE AS month_start, count(DISTINCT guid) AS n_devices,
       sum(nrs) * 5 / 3600 AS measured_hours, sum(nrs * mean) * 5 / 3600000 AS energy_kwh
FROM cohort_filter LEFT JOIN device_clean USING (guid) LEFT JOIN chassis_portable USING (guid)
WHERE dt IS NOT NULL AND nrs > 0 AND isfinite(mean) AND mean >= 0
GROUP BY 1, 2, 3
