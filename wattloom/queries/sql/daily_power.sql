-- needs: cohort_filter
SELECT guid, dt, sum(nrs * mean) FILTER (isfinite(mean)) / nullif(sum(nrs), 0) AS mean, sum(nrs)::BIGINT AS nrs_sum
FROM cohort_filter
GROUP BY guid, dt
