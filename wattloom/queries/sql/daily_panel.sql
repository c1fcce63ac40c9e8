-- needs: usage_cells, daily_temperature, cpu_normalized
WITH blocks AS (
    SELECT kind, guid, dt, sum(CASE WHEN block IN (1, 4) THEN duration_ms ELSE 0 END)::BIGINT AS first_ms,
           sum(CASE WHEN block IN (2, 5) THEN duration_ms ELSE 0 END)::BIGINT AS second_ms
    FROM usage_cells GROUP BY ALL
)
SELECT guid, dt, app.first_ms AS app_ms, app.second_ms AS event_ms, temp_avg,
       web.first_ms AS web_parent_ms, web.second_ms AS web_sub_ms, norm_usage AS cpu_norm_usage, nrs
FROM (FROM blocks WHERE kind = 'app') app
JOIN daily_temperature USING (guid, dt)
JOIN cpu_normalized USING (guid, dt)
LEFT JOIN (FROM blocks WHERE kind = 'web') web USING (guid, dt)
