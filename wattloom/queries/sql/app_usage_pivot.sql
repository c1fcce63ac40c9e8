-- needs: usage_pivots
SELECT guid, dt, feature, duration_ms FROM usage_pivots WHERE kind = 'app'
