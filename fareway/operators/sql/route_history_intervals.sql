-- Distinct route versions with their validity interval.
SELECT route_id, version_ts AS valid_from,
       lead(version_ts) OVER (PARTITION BY route_id ORDER BY version_ts) AS valid_to,
       lead(version_ts) OVER (PARTITION BY route_id ORDER BY version_ts) IS NULL AS is_current,
       name, status, deleted_at
FROM (SELECT *, row_number() OVER (PARTITION BY route_id, version_ts
                                     ORDER BY _load_id DESC, route_code DESC NULLS LAST, name DESC NULLS LAST, distance_km DESC NULLS LAST, fare_amount DESC NULLS LAST, city_id DESC NULLS LAST, stage_ids DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, deployment_type DESC NULLS LAST, number_of_stages DESC NULLS LAST, max_fare DESC NULLS LAST, destination_city_id DESC NULLS LAST, start_stage_name DESC NULLS LAST, end_stage_name DESC NULLS LAST, status DESC NULLS LAST, start_coordinates DESC NULLS LAST, end_coordinates DESC NULLS LAST, deleted_at DESC NULLS LAST, stage_buffer DESC NULLS LAST, price_km DESC NULLS LAST, franchise_id DESC NULLS LAST) AS _rn
      FROM (SELECT *, coalesce(updated_at, created_at, _loaded_at) AS version_ts FROM routes))
WHERE _rn = 1
