-- needs: cohort_devices, app_usage_pivot
SELECT guid, dt, feature, duration_ms,
       1 + (arrived >= '2024-01-01 00:00:00+00')::INT + (arrived >= '2024-02-01 00:00:00+00')::INT AS since_load
FROM app_usage_pivot JOIN (
    SELECT feature, min(load_ts) AS arrived
    FROM (
        SELECT load_ts, unnest(['sw_category_' || coalesce(sw_category, 'Other'), 'sw_event_name_' || event_name]) AS feature
        FROM app_usage JOIN cohort_devices USING (guid) LEFT JOIN app_categories USING (frgnd_proc_name)
        WHERE frgnd_proc_dt IS NOT NULL
    )
    GROUP BY feature
) USING (feature)
