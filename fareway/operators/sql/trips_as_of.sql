-- Trip state as known at 2026-04-01.
SELECT id, route_id, franchise_id, lower(trim(coalesce(status, 'unknown'), ' ')) AS trip_status,
       departure_time, version_ts, _load_id
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version_ts DESC, _load_id DESC,
                                     bus_id DESC NULLS LAST, route_id DESC NULLS LAST, driver_id DESC NULLS LAST, conductor_id DESC NULLS LAST, departure_time DESC NULLS LAST, arrival_time DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, status DESC NULLS LAST, passenger_count DESC NULLS LAST, total_passengers_carried DESC NULLS LAST, start_mileage DESC NULLS LAST, end_mileage DESC NULLS LAST, distance_covered DESC NULLS LAST, direction DESC NULLS LAST, billing_method DESC NULLS LAST, franchise_id DESC NULLS LAST) AS _rn
      FROM (SELECT *, coalesce(updated_at, created_at, _loaded_at) AS version_ts FROM trips)
      WHERE version_ts <= TIMESTAMP '2026-04-01 00:00:00' AND _loaded_at <= TIMESTAMP '2026-04-01 00:00:00')
WHERE _rn = 1
