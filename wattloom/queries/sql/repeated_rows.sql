WITH numbered AS (
    SELECT 'app_usage' AS source_table, load_ts,
           dense_rank() OVER (ORDER BY guid, event_name, frgnd_proc_dt, frgnd_proc_name, frgnd_proc_duration_ms) AS content
    FROM app_usage
    UNION ALL
    SELECT 'web_visits', load_ts,
           dense_rank() OVER (ORDER BY guid, dt, browser, parent_category, sub_category, duration_ms)
    FROM web_visits
    UNION ALL
    SELECT 'hw_metrics', load_ts,
           dense_rank() OVER (ORDER BY guid, dt, event_name, duration_ms, metric_name, attribute_metric_level1, nrs, avg_val)
    FROM hw_metrics
    UNION ALL
    SELECT 'cpu_states', load_ts, dense_rank() OVER (ORDER BY guid, dt, cpu_id, sample_count, average) FROM cpu_states
    UNION ALL
    SELECT 'package_power', load_ts, dense_rank() OVER (ORDER BY guid, dt, nrs, mean) FROM package_power
)
SELECT source_table, count(*) AS n_rows, count(*) - count(DISTINCT content) AS n_repeats,
       count(DISTINCT content) FILTER (load_ts > first_ts) AS n_resent,
       1 - count(DISTINCT content) / count(*) AS repeated_share
FROM (SELECT *, min(load_ts) OVER (PARTITION BY source_table, content) AS first_ts FROM numbered)
GROUP BY source_table
