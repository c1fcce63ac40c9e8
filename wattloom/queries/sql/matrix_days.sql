-- needs: daily_panel, daily_power, ordinal_encode
SELECT guid, dt, coalesce(mean, 0) AS power_mean
FROM daily_panel JOIN daily_power USING (guid, dt) JOIN ordinal_encode USING (guid)
