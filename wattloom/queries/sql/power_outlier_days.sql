-- needs: measured_days
WITH centred AS (
    FROM measured_days
    JOIN (SELECT guid, median(power_mean) AS device_median FROM measured_days GROUP BY guid HAVING count(*) >= 10) USING (guid)
)
SELECT *, (power_mean - device_median) / device_spread AS score
FROM centred
JOIN (SELECT guid, median(abs(power_mean - device_median)) AS device_spread FROM centred GROUP BY guid) USING (guid)
WHERE device_spread >= 0.000001 AND abs(round(score, 6)) > 5
