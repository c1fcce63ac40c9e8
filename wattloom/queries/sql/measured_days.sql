-- needs: daily_power
SELECT guid, dt, mean AS power_mean FROM daily_power WHERE dt IS NOT NULL AND mean IS NOT NULL
