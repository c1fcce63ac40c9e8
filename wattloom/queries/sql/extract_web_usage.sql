-- needs: cohort_devices
SELECT guid, dt, browser, parent_category AS web_parent_category, sub_category AS web_sub_category, duration_ms
FROM web_visits JOIN cohort_devices USING (guid)
