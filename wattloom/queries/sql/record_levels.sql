-- needs: accepted_records
SELECT guid, update_id, unnest(range(7)) AS block,
       unnest(['countryname_normalized', 'modelvendor_normalized', 'os', 'graphicsmanuf', 'cpu_family', 'cpu_suffix',
               'persona']) AS attribute,
       unnest([coalesce(value, 'None') FOR value IN [countryname_normalized, modelvendor_normalized, os, graphicsmanuf,
               cpu_family, cpu_suffix, persona]]) AS level_name
FROM accepted_records
