-- needs: encoded_records
SELECT update_id, feature, guid, feature_value FROM encoded_records WHERE update_id IS NOT NULL
