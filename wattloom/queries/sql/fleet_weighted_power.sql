-- needs: measured_days, device_clean, chassis_portable
-- Each device of a study stands for an equal part of the fleet's devices of its kind.
WITH fleet AS (
    SELECT guid, coalesce(cpu_family, 'Unknown') AS family, portable,
           count(*) OVER (PARTITION BY family, portable) / count(*) OVER () AS kind_share
    FROM device_clean JOIN chassis_portable USING (guid)
),
members AS (
    SELECT study, watts, kind_share / count(*) OVER (PARTITION BY study, family, portable) AS stands_for
    FROM (SELECT guid, avg(power_mean) AS watts FROM measured_days GROUP BY guid)
    JOIN fleet USING (guid)
    JOIN (SELECT DISTINCT guid, study FROM cohort) USING (guid)
)
SELECT study, count(*) AS n_devices, avg(watts) AS study_mean_power,
       sum(stands_for * watts) / sum(stands_for) AS fleet_mean_power, sum(stands_for) AS fleet_covered
FROM members
GROUP BY study
