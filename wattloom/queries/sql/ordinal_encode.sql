-- needs: accepted_records
SELECT guid, age_code::DOUBLE AS age_category FROM accepted_records WHERE update_id IS NULL
