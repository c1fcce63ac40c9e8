-- needs: accepted_records, encoded_records
WITH latest AS (
    SELECT guid, update_id, count(*) OVER (PARTITION BY guid) AS n_updates,
           CASE WHEN chassistype IN ('Notebook', '2 in 1', 'Tablet') THEN 1 ELSE 0 END AS portable
    FROM accepted_records
    WHERE update_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY guid ORDER BY changed_ts DESC, update_id DESC) = 1
)
SELECT guid, update_id, n_updates, portable,
       max(feature_value) FILTER (feature = 'age_category') AS age_category,
       max(feature_value) FILTER (feature = 'ram') AS ram,
       max(feature_value) FILTER (feature = 'num_cores') AS num_cores,
       max(feature_value) FILTER (feature = 'screensize_category') AS screensize_category,
       (7 - count(*) FILTER (is_indicator AND feature_value = 1))::INT AS n_unseen
FROM latest JOIN encoded_records USING (guid, update_id)
GROUP BY guid, update_id, n_updates, portable
