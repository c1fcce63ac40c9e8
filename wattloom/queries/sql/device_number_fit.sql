-- needs: record_numbers
WITH known AS (FROM record_numbers WHERE update_id IS NULL),
modes AS (
    SELECT attribute, first(digits ORDER BY n DESC, digits) AS fill_value
    FROM (SELECT attribute, digits, count(*) AS n FROM known WHERE digits IS NOT NULL GROUP BY ALL)
    GROUP BY attribute
)
SELECT attribute, fill_value, count(*) - count(digits) AS n_filled, avg(number) AS feature_mean,
       CASE WHEN min(number) = max(number) THEN 0 ELSE stddev_pop(number) END AS deviation
FROM (SELECT *, coalesce(digits, fill_value)::DOUBLE AS number FROM known JOIN modes USING (attribute))
GROUP BY attribute, fill_value
