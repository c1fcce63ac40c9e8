-- needs: daily_power, cohort_filter
FROM daily_power JOIN (SELECT guid, dt, count(*) AS n_rows FROM cohort_filter GROUP BY ALL) USING (guid, dt)
