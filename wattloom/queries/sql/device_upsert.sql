WITH winners AS (
    SELECT * EXCLUDE (changed_ts) FROM sysinfo_updates
    QUALIFY row_number() OVER (PARTITION BY guid ORDER BY changed_ts DESC, update_id DESC) = 1
)
SELECT *, NULL::BIGINT AS update_id, 'kept' AS outcome FROM sysinfo ANTI JOIN winners USING (guid)
UNION ALL BY NAME
SELECT *, CASE WHEN guid IN (SELECT guid FROM sysinfo) THEN 'updated' ELSE 'inserted' END AS outcome FROM winners
