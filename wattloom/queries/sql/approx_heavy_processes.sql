SELECT *, (sum(approx_rows) OVER (PARTITION BY month_start))::BIGINT AS month_rows
FROM (
    SELECT date_trunc('month', frgnd_proc_dt)::DATE AS month_start, frgnd_proc_name, count(*) AS approx_rows
    FROM app_usage
    WHERE frgnd_proc_dt IS NOT NULL AND frgnd_proc_name IS NOT NULL
    GROUP BY ALL
)
QUALIFY approx_rows * 200 >= month_rows
