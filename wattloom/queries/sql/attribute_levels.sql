-- needs: device_clean
SELECT guid, attribute, coalesce(level_name, 'Unknown') AS level_name
FROM device_clean UNPIVOT INCLUDE NULLS (level_name FOR attribute IN (
    countryname_normalized, modelvendor_normalized, os, graphicsmanuf, cpu_family, cpu_suffix, persona, age_category
))
