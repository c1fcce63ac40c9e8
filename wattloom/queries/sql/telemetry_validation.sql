-- needs: telemetry_rows
SELECT source_table,
       CASE WHEN guid IS NULL OR dt IS NULL THEN 'missing_key'
            WHEN dt > load_day THEN 'future_day'
            WHEN cpu_id IS NULL OR NOT regexp_full_match(cpu_id, '_TOTAL|[0-9]{1,9}') THEN 'bad_cpu_id'
            WHEN weight IS NULL OR weight < 1 THEN 'bad_weight'
            WHEN reading IS NULL OR NOT isfinite(reading) THEN 'bad_reading'
            WHEN duration_ms IS NULL OR duration_ms < 0 THEN 'bad_duration'
            ELSE 'ok' END AS verdict,
       count(*) AS n_rows, count(DISTINCT guid) AS n_devices
FROM telemetry_rows
GROUP BY ALL
