-- The rows of sysinfo, which have no update_id, and the distinct updates.
WITH records AS (FROM sysinfo UNION ALL BY NAME SELECT DISTINCT * FROM sysinfo_updates),
marked AS (
    SELECT guid, update_id, changed_ts, chassistype,
           regexp_replace(COLUMNS(* EXCLUDE (guid, update_id, changed_ts, chassistype)), '^(n/a|N/A)$', 'Unknown')
    FROM records
)
SELECT * REPLACE (
    CASE WHEN cpu_suffix LIKE '%Core%' THEN cpu_suffix ELSE 'Other' END AS cpu_suffix,
    regexp_replace(replace(screensize_category, 'x', ''), '^(>24|<20|<21|>60|Unknown)$', '-1') AS screensize_category
)
FROM marked
