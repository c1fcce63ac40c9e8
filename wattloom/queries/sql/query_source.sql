-- needs: cohort_devices
SELECT guid, event_name, count(*) AS n_rows, count(DISTINCT dt) AS n_days, sum(duration_ms)::BIGINT AS duration_ms
FROM hw_metrics JOIN cohort_devices USING (guid)
WHERE event_name IS NOT NULL
GROUP BY guid, event_name
