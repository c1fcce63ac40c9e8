-- needs: daily_power
SELECT daily_power.*, first_load, last_load
FROM daily_power JOIN (
    SELECT guid, dt, min(load_no) AS first_load, max(load_no) AS last_load
    FROM (
        SELECT *, 1 + (load_ts >= '2024-01-01 00:00:00+00')::INT + (load_ts >= '2024-02-01 00:00:00+00')::INT AS load_no
        FROM package_power
    )
    GROUP BY guid, dt
) loads ON loads.guid = daily_power.guid AND loads.dt IS NOT DISTINCT FROM daily_power.dt
