-- needs: cleaned_records
SELECT *, list_position(
    ['Unknown', '0-1 year', '1-2 years', '2-3 years', '3-4 years', '4-5 years', '5-6 years', '6+ years'],
    coalesce(age_category, 'Unknown')
) - 1 AS age_code
FROM cleaned_records
WHERE age_code >= 0
