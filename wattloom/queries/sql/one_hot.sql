WITH chassis AS (SELECT guid, 'chassistype_' || coalesce(chassistype, 'None') AS own FROM sysinfo)
SELECT guid, feature, (own = feature)::DOUBLE AS feature_value
FROM (SELECT *, unnest((SELECT list(DISTINCT own) FROM chassis)) AS feature FROM chassis)
