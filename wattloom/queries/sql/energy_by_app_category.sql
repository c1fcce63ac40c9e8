-- needs: cohort_filter, app_categorize
WITH spells AS (
    SELECT guid, dt, sw_category, frgnd_proc_duration_ms / sum(frgnd_proc_duration_ms) OVER (PARTITION BY guid, dt) AS share
    FROM app_categorize WHERE frgnd_proc_duration_ms > 0
),
days AS (
    SELECT guid, dt, sum(nrs) * 5 / 3600 AS hours, sum(nrs * mean) * 5 / 3600000 AS kwh
    FROM cohort_filter WHERE dt IS NOT NULL AND nrs > 0 AND isfinite(mean) AND mean >= 0 GROUP BY guid, dt
)
SELECT sw_category, count(DISTINCT guid) AS n_devices, sum(coalesce(share, 1) * hours) AS measured_hours,
       sum(coalesce(share, 1) * kwh) AS energy_kwh, 1000 * energy_kwh / measured_hours AS mean_watts
FROM days LEFT JOIN spells USING (guid, dt)
GROUP BY sw_category
