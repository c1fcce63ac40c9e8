-- needs: app_categorize, extract_web_usage
-- The cells of the app and web pivots that have rows. `block` numbers them as the matrix orders its columns.
SELECT kind, block, guid, dt, level_name, prefix || level_name AS feature, coalesce(sum(spent), 0)::BIGINT AS duration_ms
FROM (
    SELECT 'app' AS kind, guid, dt, frgnd_proc_duration_ms AS spent, unnest([1, 2]) AS block,
           unnest(['sw_category_', 'sw_event_name_']) AS prefix, unnest([sw_category, sw_event_name]) AS level_name
    FROM app_categorize
    UNION ALL
    SELECT 'web', guid, dt, duration_ms, unnest([4, 5]),
           unnest(['web_parent_category_', 'web_sub_category_']), unnest([web_parent_category, web_sub_category])
    FROM extract_web_usage
)
WHERE dt IS NOT NULL AND level_name IS NOT NULL
GROUP BY ALL
