SELECT * FROM sysinfo
