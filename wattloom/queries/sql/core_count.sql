-- needs: cohort_devices
SELECT guid, cores, numeric_cores, cores < numeric_cores AS undercounted,
       CASE WHEN regexp_full_match(num_cores, '[0-9]{1,9}') THEN num_cores::INT END AS declared_cores
FROM (
    SELECT guid, max(cpu_id)::INT + 1 AS cores, max(cpu_id::INT) + 1 AS numeric_cores
    FROM cpu_states JOIN cohort_devices USING (guid)
    WHERE regexp_full_match(cpu_id, '[0-9]{1,9}')
    GROUP BY guid
) LEFT JOIN sysinfo USING (guid)
