-- Full bus snapshot, version-stamped.
SELECT * EXCLUDE (_load_id, _loaded_at), coalesce(updated_at, created_at, _loaded_at) AS version_ts, _load_id FROM buses
