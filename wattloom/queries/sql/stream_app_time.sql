-- needs: app_categorize
SELECT dt, sw_category, count(*) AS n_rows, count(DISTINCT guid) AS n_devices,
       coalesce(sum(frgnd_proc_duration_ms), 0)::BIGINT AS duration_ms
FROM app_categorize
WHERE dt IS NOT NULL
GROUP BY dt, sw_category
