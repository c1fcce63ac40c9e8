-- needs: telemetry_rows
SELECT source_table, guid, count(*) AS n_rows, median(count(*)) OVER same_table AS median_rows,
       count(*) / sum(count(*)) OVER same_table AS row_share
FROM telemetry_rows
WHERE guid IS NOT NULL
GROUP BY source_table, guid
WINDOW same_table AS (PARTITION BY source_table)
QUALIFY n_rows > 20 * median_rows
