-- needs: record_numbers, device_number_fit
SELECT guid, max(number) FILTER (attribute = 'ram') AS ram, max(number) FILTER (attribute = 'num_cores') AS num_cores,
       max(number) FILTER (attribute = 'screensize_category') AS screensize_category
FROM (
    SELECT *, coalesce(digits, fill_value)::DOUBLE AS number
    FROM record_numbers LEFT JOIN device_number_fit USING (attribute)
    WHERE update_id IS NULL
)
GROUP BY guid
