-- needs: cohort_devices
WITH visits AS (
    SELECT guid, dt, browser, parent_category, sub_category, duration_ms,
           make_timestamp(epoch_us(load_ts))::DATE - dt > 3 AS late, count(*) AS copies
    FROM web_visits JOIN cohort_devices USING (guid)
    WHERE dt IS NOT NULL
    GROUP BY ALL
)
SELECT guid, dt, coalesce(sum(duration_ms) FILTER (NOT late), 0)::BIGINT AS duration_ms,
       count(*) FILTER (NOT late) AS n_kept, coalesce(sum(copies - 1) FILTER (NOT late), 0)::BIGINT AS n_repeats,
       coalesce(sum(copies) FILTER (late), 0)::BIGINT AS n_late
FROM visits
GROUP BY guid, dt
