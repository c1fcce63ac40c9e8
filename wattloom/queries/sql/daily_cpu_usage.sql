-- needs: cohort_devices
SELECT guid, dt, sum(sample_count * average) FILTER (isfinite(average)) / nullif(sum(sample_count), 0) AS usage,
       sum(sample_count)::BIGINT AS nrs
FROM cpu_states JOIN cohort_devices USING (guid)
WHERE cpu_id = '_TOTAL'
GROUP BY guid, dt
