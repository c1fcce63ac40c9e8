SELECT guid, chassistype, CASE WHEN chassistype IN ('Notebook', '2 in 1', 'Tablet') THEN 1 ELSE 0 END AS portable
FROM sysinfo
