-- needs: accepted_records
SELECT * REPLACE (CASE WHEN regexp_full_match(digits, '-?[0-9]+([.][0-9]+)?') THEN digits END AS digits)
FROM (
    SELECT guid, update_id, unnest(['ram', 'num_cores', 'screensize_category']) AS attribute,
           unnest([ram, num_cores, screensize_category]) AS digits
    FROM accepted_records
)
