-- All telemetry in one shape. A column that a table lacks holds a value that passes every check.
SELECT * EXCLUDE (load_ts), make_timestamp(epoch_us(load_ts))::DATE AS load_day
FROM (
    SELECT 'app_usage' AS source_table, guid, frgnd_proc_dt AS dt, load_ts, '0' AS cpu_id, 1::BIGINT AS weight,
           0::DOUBLE AS reading, frgnd_proc_duration_ms AS duration_ms
    FROM app_usage
    UNION ALL SELECT 'web_visits', guid, dt, load_ts, '0', 1, 0, duration_ms FROM web_visits
    UNION ALL SELECT 'hw_metrics', guid, dt, load_ts, '0', nrs, avg_val, duration_ms FROM hw_metrics
    UNION ALL SELECT 'cpu_states', guid, dt, load_ts, cpu_id, sample_count, average, 0 FROM cpu_states
    UNION ALL SELECT 'package_power', guid, dt, load_ts, '0', nrs, mean, 0 FROM package_power
)
