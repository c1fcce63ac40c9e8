-- needs: daily_power
SELECT guid, dt, (isodow(dt) - 1)::INT AS day_of_week, month(dt)::INT AS month_of_year
FROM daily_power WHERE dt IS NOT NULL
