-- Rows landed per table and load.
SELECT 'boarding_records' AS table_name, _load_id, max(_loaded_at) AS loaded_at, count(*) AS rows_written, count(DISTINCT id) AS distinct_keys FROM boarding_records GROUP BY _load_id
UNION ALL
SELECT 'payment_transactions' AS table_name, _load_id, max(_loaded_at) AS loaded_at, count(*) AS rows_written, count(DISTINCT id) AS distinct_keys FROM payment_transactions GROUP BY _load_id
UNION ALL
SELECT 'trips' AS table_name, _load_id, max(_loaded_at) AS loaded_at, count(*) AS rows_written, count(DISTINCT id) AS distinct_keys FROM trips GROUP BY _load_id
UNION ALL
SELECT 'routes' AS table_name, _load_id, max(_loaded_at) AS loaded_at, count(*) AS rows_written, count(DISTINCT route_id) AS distinct_keys FROM routes GROUP BY _load_id
UNION ALL
SELECT 'buses' AS table_name, _load_id, max(_loaded_at) AS loaded_at, count(*) AS rows_written, count(DISTINCT id) AS distinct_keys FROM buses GROUP BY _load_id
