SELECT DISTINCT guid FROM cohort WHERE guid IS NOT NULL
