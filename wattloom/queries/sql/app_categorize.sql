-- needs: extract_app_usage
SELECT extract_app_usage.*, coalesce(sw_category, 'Other') AS sw_category
FROM extract_app_usage LEFT JOIN app_categories USING (frgnd_proc_name)
