-- needs: cohort_devices
SELECT guid, dt, nrs, mean FROM package_power JOIN cohort_devices USING (guid)
