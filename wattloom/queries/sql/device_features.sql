-- needs: encoded_records
SELECT guid, feature, feature_value FROM encoded_records WHERE update_id IS NULL
