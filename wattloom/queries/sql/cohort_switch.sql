-- needs: extracted_rows, extract_cohort
SELECT dataset, count(*) FILTER (was_in) AS rows_before, count(*) FILTER (was_in AND NOT is_in) AS rows_deleted,
       count(*) FILTER (is_in AND NOT was_in) AS rows_added, count(*) FILTER (is_in) AS rows_after
FROM extract_cohort
LEFT JOIN extracted_rows USING (dataset)
LEFT JOIN (
    SELECT guid, bool_or(study = 'baseline') AS was_in, bool_or(study = 'portables') AS is_in FROM cohort GROUP BY guid
) USING (guid)
GROUP BY dataset
