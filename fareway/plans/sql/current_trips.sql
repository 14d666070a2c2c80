-- Newest version of every trip.
WITH
cur_trips AS (
  SELECT * EXCLUDE (_load_id, _loaded_at, _rn, version_ts), version_ts, _load_id FROM (
    SELECT *, coalesce(updated_at, created_at, _loaded_at) AS version_ts,
           row_number() OVER (PARTITION BY id
             ORDER BY coalesce(updated_at, created_at, _loaded_at) DESC, _load_id DESC,
                      bus_id DESC NULLS LAST, route_id DESC NULLS LAST, driver_id DESC NULLS LAST, conductor_id DESC NULLS LAST, departure_time DESC NULLS LAST, arrival_time DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, status DESC NULLS LAST, passenger_count DESC NULLS LAST, total_passengers_carried DESC NULLS LAST, start_mileage DESC NULLS LAST, end_mileage DESC NULLS LAST, distance_covered DESC NULLS LAST, direction DESC NULLS LAST, billing_method DESC NULLS LAST, franchise_id DESC NULLS LAST) AS _rn
    FROM trips) WHERE _rn = 1)
SELECT * FROM cur_trips
