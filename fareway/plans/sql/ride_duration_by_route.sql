-- Ride time per route.
WITH
cur_boardings AS (
  SELECT * EXCLUDE (_loaded_at, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
             ORDER BY coalesce(updated_at, created_at) DESC NULLS LAST, _load_id DESC,
                      trip_id DESC NULLS LAST, user_id DESC NULLS LAST, payment_txn_id DESC NULLS LAST, onboard_stage_id DESC NULLS LAST, verified_by_id DESC NULLS LAST, alighted_at DESC NULLS LAST, alight_stage_id DESC NULLS LAST, onboarded_at DESC NULLS LAST, seat_number DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, status DESC NULLS LAST, alighting_distance DESC NULLS LAST, boarding_distance DESC NULLS LAST, passenger_name DESC NULLS LAST) AS _rn
    FROM boarding_records) WHERE _rn = 1),
cur_trips AS (
  SELECT * EXCLUDE (_load_id, _loaded_at, _rn, version_ts), version_ts, _load_id FROM (
    SELECT *, coalesce(updated_at, created_at, _loaded_at) AS version_ts,
           row_number() OVER (PARTITION BY id
             ORDER BY coalesce(updated_at, created_at, _loaded_at) DESC, _load_id DESC,
                      bus_id DESC NULLS LAST, route_id DESC NULLS LAST, driver_id DESC NULLS LAST, conductor_id DESC NULLS LAST, departure_time DESC NULLS LAST, arrival_time DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, status DESC NULLS LAST, passenger_count DESC NULLS LAST, total_passengers_carried DESC NULLS LAST, start_mileage DESC NULLS LAST, end_mileage DESC NULLS LAST, distance_covered DESC NULLS LAST, direction DESC NULLS LAST, billing_method DESC NULLS LAST, franchise_id DESC NULLS LAST) AS _rn
    FROM trips) WHERE _rn = 1),
timed AS (
  SELECT trip_id, date_diff('microsecond', onboarded_at, alighted_at) / 60000000.0 AS minutes FROM cur_boardings
  WHERE lower(trim(coalesce(status, ''), ' ')) = 'alighted' AND onboarded_at IS NOT NULL
    AND alighted_at IS NOT NULL AND alighted_at >= onboarded_at)
SELECT t.route_id, count(*) AS rides, avg(minutes) AS avg_minutes, max(minutes) AS max_minutes
FROM timed r JOIN cur_trips t ON t.id = r.trip_id WHERE t.route_id IS NOT NULL GROUP BY 1
