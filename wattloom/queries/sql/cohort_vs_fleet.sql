-- needs: attribute_levels
WITH members AS (FROM (SELECT DISTINCT guid, study FROM cohort) JOIN attribute_levels USING (guid))
SELECT study, attribute, level_name, coalesce(matching, 0) AS study_devices, fleet_devices,
       study_devices / study_size AS study_share, fleet_devices / fleet_size AS fleet_share,
       fleet_share / nullif(study_share, 0) AS weight
FROM (SELECT attribute, level_name, count(*) AS fleet_devices FROM attribute_levels GROUP BY ALL)
JOIN (SELECT attribute, count(*) AS fleet_size FROM attribute_levels GROUP BY ALL) USING (attribute)
JOIN (SELECT study, attribute, count(*) AS study_size FROM members GROUP BY ALL) USING (attribute)
LEFT JOIN (SELECT study, attribute, level_name, count(*) AS matching FROM members GROUP BY ALL)
    USING (study, attribute, level_name)
