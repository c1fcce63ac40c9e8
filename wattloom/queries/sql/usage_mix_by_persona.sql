-- needs: usage_pivots, device_clean
SELECT *, duration_ms / nullif(sum(duration_ms) OVER (PARTITION BY usage_kind, persona), 0) AS time_share
FROM (
    SELECT kind AS usage_kind, coalesce(persona, 'Unknown') AS persona, level_name AS category,
           sum(duration_ms)::BIGINT AS duration_ms, count(DISTINCT guid) FILTER (duration_ms > 0) AS n_devices
    FROM usage_pivots JOIN device_clean USING (guid)
    WHERE block IN (1, 4)
    GROUP BY 1, 2, 3
)
