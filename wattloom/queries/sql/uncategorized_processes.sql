-- needs: extract_app_usage
SELECT frgnd_proc_name, (row_number() OVER (ORDER BY duration_ms DESC, frgnd_proc_name))::INT AS time_rank,
       duration_ms, n_rows, n_devices
FROM (
    SELECT frgnd_proc_name, coalesce(sum(frgnd_proc_duration_ms), 0)::BIGINT AS duration_ms, count(*) AS n_rows,
           count(DISTINCT guid) AS n_devices
    FROM extract_app_usage LEFT JOIN app_categories USING (frgnd_proc_name)
    WHERE frgnd_proc_name IS NOT NULL AND sw_category IS NULL
    GROUP BY frgnd_proc_name
)
QUALIFY time_rank <= 200
