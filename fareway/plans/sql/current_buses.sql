-- Newest version of every bus.
WITH
cur_buses AS (
  SELECT * EXCLUDE (_load_id, _loaded_at, _rn, version_ts), version_ts, _load_id FROM (
    SELECT *, coalesce(updated_at, created_at, _loaded_at) AS version_ts,
           row_number() OVER (PARTITION BY id
             ORDER BY coalesce(updated_at, created_at, _loaded_at) DESC, _load_id DESC,
                      bus_type_id DESC NULLS LAST, city_id DESC NULLS LAST, plate_number DESC NULLS LAST, fleet_number DESC NULLS LAST, capacity DESC NULLS LAST, standing DESC NULLS LAST, seating DESC NULLS LAST, has_ac DESC NULLS LAST, has_wifi DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, status DESC NULLS LAST, franchise_id DESC NULLS LAST) AS _rn
    FROM buses) WHERE _rn = 1)
SELECT * FROM cur_buses
