-- needs: usage_cells, daily_temperature, daily_panel, daily_power, matrix_days
WITH app_days AS (SELECT DISTINCT guid, dt FROM usage_cells WHERE kind = 'app'),
survivors AS (
    SELECT 1 AS stage_no, guid, dt FROM app_days
    UNION ALL SELECT 2, guid, dt FROM app_days JOIN daily_temperature USING (guid, dt)
    UNION ALL SELECT 3, guid, dt FROM daily_panel
    UNION ALL SELECT 4, guid, dt FROM daily_panel JOIN daily_power USING (guid, dt)
    UNION ALL SELECT 5, guid, dt FROM matrix_days
)
SELECT stage_no, stage, count(guid) AS n_days, count(DISTINCT guid) AS n_devices,
       coalesce(lag(count(guid)) OVER (ORDER BY stage_no) - count(guid), 0) AS n_lost,
       count(guid) - count(kind) AS n_without_web
FROM (VALUES (1, 'app'), (2, 'temperature'), (3, 'cpu'), (4, 'power'), (5, 'device')) AS stages(stage_no, stage)
LEFT JOIN survivors USING (stage_no)
LEFT JOIN (SELECT DISTINCT guid, dt, kind FROM usage_cells WHERE kind = 'web') USING (guid, dt)
GROUP BY stage_no, stage
