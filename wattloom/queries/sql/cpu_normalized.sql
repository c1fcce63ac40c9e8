-- needs: daily_cpu_usage, core_count
SELECT guid, dt, cores * usage AS norm_usage, nrs FROM daily_cpu_usage JOIN core_count USING (guid)
