-- needs: cohort_devices, core_count
WITH seen AS (
    SELECT guid, frgnd_proc_dt AS dt, 'app' AS kind FROM app_usage
    UNION SELECT guid, dt, 'web' FROM web_visits
    UNION SELECT guid, dt, 'temp' FROM hw_metrics WHERE metric_name LIKE '%TEMPERATURE%'
    UNION SELECT guid, dt, 'cpu' FROM cpu_states WHERE cpu_id = '_TOTAL'
    UNION SELECT guid, dt, 'power' FROM package_power
),
complete AS (
    SELECT guid, dt, 'complete' AS kind, dt - lag(dt) OVER (PARTITION BY guid ORDER BY dt) - 1 AS gap
    FROM (SELECT guid, dt FROM seen WHERE kind <> 'web' AND dt IS NOT NULL GROUP BY guid, dt HAVING count(*) = 4)
)
SELECT guid, count(dt) FILTER (kind = 'app') AS app_days, count(dt) FILTER (kind = 'web') AS web_days,
       count(dt) FILTER (kind = 'temp') AS temp_days, count(dt) FILTER (kind = 'cpu') AS cpu_days,
       count(dt) FILTER (kind = 'power') AS power_days, count(dt) FILTER (kind = 'complete') AS complete_days,
       max(gap)::INT AS longest_gap, guid IN (SELECT guid FROM core_count) AS has_cores,
       guid IN (SELECT guid FROM sysinfo) AS in_sysinfo
FROM cohort_devices LEFT JOIN (FROM seen UNION ALL BY NAME FROM complete) USING (guid)
GROUP BY guid
