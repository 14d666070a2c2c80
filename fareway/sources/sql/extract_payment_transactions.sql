-- Payments changed strictly after the cutoff, version-stamped.
SELECT * EXCLUDE (_load_id, _loaded_at), coalesce(updated_at, created_at, _loaded_at) AS version_ts, _load_id
FROM payment_transactions WHERE updated_at > TIMESTAMP '2026-03-22 00:00:00' OR created_at > TIMESTAMP '2026-03-22 00:00:00'
