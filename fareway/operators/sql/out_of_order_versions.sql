-- Payment rows that landed after a newer version.
WITH r AS (SELECT DISTINCT id, coalesce(updated_at, created_at, _loaded_at) AS version_ts, _load_id FROM payment_transactions)
SELECT a.id, a.version_ts, a._load_id, max(b.version_ts) FILTER (b._load_id < a._load_id) AS newer_version_ts, min(b._load_id) AS newer_load_id,
       a._load_id - min(b._load_id) AS lag_loads
FROM r a JOIN r b ON b.id = a.id AND b.version_ts > a.version_ts
GROUP BY a.id, a.version_ts, a._load_id
HAVING min(b._load_id) < a._load_id
