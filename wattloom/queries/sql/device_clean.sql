-- needs: cleaned_records
SELECT * EXCLUDE (update_id, changed_ts, chassistype) FROM cleaned_records WHERE update_id IS NULL
