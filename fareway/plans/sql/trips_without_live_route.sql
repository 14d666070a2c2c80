-- Trips whose route cannot be named.
WITH
cur_trips AS (
  SELECT * EXCLUDE (_load_id, _loaded_at, _rn, version_ts), version_ts, _load_id FROM (
    SELECT *, coalesce(updated_at, created_at, _loaded_at) AS version_ts,
           row_number() OVER (PARTITION BY id
             ORDER BY coalesce(updated_at, created_at, _loaded_at) DESC, _load_id DESC,
                      bus_id DESC NULLS LAST, route_id DESC NULLS LAST, driver_id DESC NULLS LAST, conductor_id DESC NULLS LAST, departure_time DESC NULLS LAST, arrival_time DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, status DESC NULLS LAST, passenger_count DESC NULLS LAST, total_passengers_carried DESC NULLS LAST, start_mileage DESC NULLS LAST, end_mileage DESC NULLS LAST, distance_covered DESC NULLS LAST, direction DESC NULLS LAST, billing_method DESC NULLS LAST, franchise_id DESC NULLS LAST) AS _rn
    FROM trips) WHERE _rn = 1),
cur_routes AS (
  SELECT * EXCLUDE (_load_id, _loaded_at, _rn, version_ts), version_ts, _load_id FROM (
    SELECT *, coalesce(updated_at, created_at, _loaded_at) AS version_ts,
           row_number() OVER (PARTITION BY route_id
             ORDER BY coalesce(updated_at, created_at, _loaded_at) DESC, _load_id DESC,
                      route_code DESC NULLS LAST, name DESC NULLS LAST, distance_km DESC NULLS LAST, fare_amount DESC NULLS LAST, city_id DESC NULLS LAST, stage_ids DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, deployment_type DESC NULLS LAST, number_of_stages DESC NULLS LAST, max_fare DESC NULLS LAST, destination_city_id DESC NULLS LAST, start_stage_name DESC NULLS LAST, end_stage_name DESC NULLS LAST, status DESC NULLS LAST, start_coordinates DESC NULLS LAST, end_coordinates DESC NULLS LAST, deleted_at DESC NULLS LAST, stage_buffer DESC NULLS LAST, price_km DESC NULLS LAST, franchise_id DESC NULLS LAST) AS _rn
    FROM routes) WHERE _rn = 1)
SELECT t.id AS trip_id, t.route_id, CAST(coalesce(t.created_at, t.updated_at, t.version_ts) AS DATE) AS trip_date,
       CASE WHEN t.route_id IS NULL THEN 'null_route' WHEN r.route_id IS NOT NULL THEN 'deleted_route'
            ELSE 'unknown_route' END AS reason
FROM cur_trips t LEFT JOIN cur_routes r ON r.route_id = t.route_id
WHERE t.route_id IS NULL OR r.route_id IS NULL OR r.deleted_at IS NOT NULL
