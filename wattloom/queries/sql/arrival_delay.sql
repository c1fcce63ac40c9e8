-- needs: telemetry_rows
SELECT source_table, delay_days, count(*) AS n_rows, max(share) AS share_arrived
FROM (
    SELECT source_table, (load_day - dt)::INT AS delay_days,
           cume_dist() OVER (PARTITION BY source_table ORDER BY load_day - dt) AS share
    FROM telemetry_rows WHERE dt IS NOT NULL
)
GROUP BY ALL
