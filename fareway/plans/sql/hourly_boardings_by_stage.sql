-- Valid boardings per stage and hour of day.
WITH
cur_boardings AS (
  SELECT * EXCLUDE (_loaded_at, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
             ORDER BY coalesce(updated_at, created_at) DESC NULLS LAST, _load_id DESC,
                      trip_id DESC NULLS LAST, user_id DESC NULLS LAST, payment_txn_id DESC NULLS LAST, onboard_stage_id DESC NULLS LAST, verified_by_id DESC NULLS LAST, alighted_at DESC NULLS LAST, alight_stage_id DESC NULLS LAST, onboarded_at DESC NULLS LAST, seat_number DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, status DESC NULLS LAST, alighting_distance DESC NULLS LAST, boarding_distance DESC NULLS LAST, passenger_name DESC NULLS LAST) AS _rn
    FROM boarding_records) WHERE _rn = 1),
valid_boardings AS (
  SELECT * FROM cur_boardings
  WHERE lower(trim(coalesce(status, ''), ' ')) IN ('onboarded', 'alighted') AND trip_id IS NOT NULL)
SELECT onboard_stage_id, CAST(hour(onboarded_at) AS INTEGER) AS boarding_hour, count(*) AS boardings,
       count(DISTINCT CAST(onboarded_at AS DATE)) AS active_days
FROM valid_boardings WHERE onboard_stage_id IS NOT NULL AND onboarded_at IS NOT NULL
GROUP BY 1, 2
