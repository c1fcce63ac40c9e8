-- needs: cohort_devices
SELECT guid, event_name AS sw_event_name, frgnd_proc_dt AS dt, frgnd_proc_name, frgnd_proc_duration_ms
FROM app_usage JOIN cohort_devices USING (guid)
