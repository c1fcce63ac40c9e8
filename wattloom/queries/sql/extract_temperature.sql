-- needs: cohort_devices
SELECT guid, dt, event_name AS temp_event_name, duration_ms, metric_name,
       attribute_metric_level1 AS temp_attribute_metric_level1, nrs,
       CASE WHEN isfinite(avg_val) THEN avg_val END AS avg_val
FROM hw_metrics JOIN cohort_devices USING (guid)
WHERE metric_name LIKE '%TEMPERATURE%'
