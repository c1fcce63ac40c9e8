-- needs: cpu_normalized, core_count
SELECT guid, dt, cores, norm_usage, nrs FROM cpu_normalized JOIN core_count USING (guid) WHERE dt IS NOT NULL
