-- Rows per table by landing delay.
SELECT 'boarding_records' AS table_name, lag_bucket, count(*) AS rows, max(lag_hours) AS max_lag_hours FROM (
  SELECT lag_hours, CASE WHEN lag_hours IS NULL THEN 'no_time' WHEN lag_hours < 0 THEN 'negative'
                         WHEN lag_hours < 3 THEN '0-3h' WHEN lag_hours < 24 THEN '3-24h'
                         WHEN lag_hours < 168 THEN '1-7d' ELSE '7d+' END AS lag_bucket
  FROM (SELECT date_diff('microsecond', coalesce(updated_at, created_at), _loaded_at) / 3600000000.0 AS lag_hours FROM boarding_records))
GROUP BY lag_bucket
UNION ALL
SELECT 'payment_transactions' AS table_name, lag_bucket, count(*) AS rows, max(lag_hours) AS max_lag_hours FROM (
  SELECT lag_hours, CASE WHEN lag_hours IS NULL THEN 'no_time' WHEN lag_hours < 0 THEN 'negative'
                         WHEN lag_hours < 3 THEN '0-3h' WHEN lag_hours < 24 THEN '3-24h'
                         WHEN lag_hours < 168 THEN '1-7d' ELSE '7d+' END AS lag_bucket
  FROM (SELECT date_diff('microsecond', coalesce(updated_at, created_at), _loaded_at) / 3600000000.0 AS lag_hours FROM payment_transactions))
GROUP BY lag_bucket
UNION ALL
SELECT 'trips' AS table_name, lag_bucket, count(*) AS rows, max(lag_hours) AS max_lag_hours FROM (
  SELECT lag_hours, CASE WHEN lag_hours IS NULL THEN 'no_time' WHEN lag_hours < 0 THEN 'negative'
                         WHEN lag_hours < 3 THEN '0-3h' WHEN lag_hours < 24 THEN '3-24h'
                         WHEN lag_hours < 168 THEN '1-7d' ELSE '7d+' END AS lag_bucket
  FROM (SELECT date_diff('microsecond', coalesce(updated_at, created_at), _loaded_at) / 3600000000.0 AS lag_hours FROM trips))
GROUP BY lag_bucket
UNION ALL
SELECT 'routes' AS table_name, lag_bucket, count(*) AS rows, max(lag_hours) AS max_lag_hours FROM (
  SELECT lag_hours, CASE WHEN lag_hours IS NULL THEN 'no_time' WHEN lag_hours < 0 THEN 'negative'
                         WHEN lag_hours < 3 THEN '0-3h' WHEN lag_hours < 24 THEN '3-24h'
                         WHEN lag_hours < 168 THEN '1-7d' ELSE '7d+' END AS lag_bucket
  FROM (SELECT date_diff('microsecond', coalesce(updated_at, created_at), _loaded_at) / 3600000000.0 AS lag_hours FROM routes))
GROUP BY lag_bucket
UNION ALL
SELECT 'buses' AS table_name, lag_bucket, count(*) AS rows, max(lag_hours) AS max_lag_hours FROM (
  SELECT lag_hours, CASE WHEN lag_hours IS NULL THEN 'no_time' WHEN lag_hours < 0 THEN 'negative'
                         WHEN lag_hours < 3 THEN '0-3h' WHEN lag_hours < 24 THEN '3-24h'
                         WHEN lag_hours < 168 THEN '1-7d' ELSE '7d+' END AS lag_bucket
  FROM (SELECT date_diff('microsecond', coalesce(updated_at, created_at), _loaded_at) / 3600000000.0 AS lag_hours FROM buses))
GROUP BY lag_bucket
