-- needs: scaled_cells
SELECT guid, dt, max(feature_value) FILTER (feature = 'temp_avg') AS temp_avg,
       max(feature_value) FILTER (feature = 'cpu_norm_usage') AS cpu_norm_usage,
       max(feature_value) FILTER (feature = 'nrs') AS nrs
FROM scaled_cells
GROUP BY guid, dt
