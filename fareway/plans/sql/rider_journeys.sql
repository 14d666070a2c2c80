-- Rider journeys: boardings at most an hour apart.
WITH
cur_boardings AS (
  SELECT * EXCLUDE (_loaded_at, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
             ORDER BY coalesce(updated_at, created_at) DESC NULLS LAST, _load_id DESC,
                      trip_id DESC NULLS LAST, user_id DESC NULLS LAST, payment_txn_id DESC NULLS LAST, onboard_stage_id DESC NULLS LAST, verified_by_id DESC NULLS LAST, alighted_at DESC NULLS LAST, alight_stage_id DESC NULLS LAST, onboarded_at DESC NULLS LAST, seat_number DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, status DESC NULLS LAST, alighting_distance DESC NULLS LAST, boarding_distance DESC NULLS LAST, passenger_name DESC NULLS LAST) AS _rn
    FROM boarding_records) WHERE _rn = 1),
valid_boardings AS (
  SELECT * FROM cur_boardings
  WHERE lower(trim(coalesce(status, ''), ' ')) IN ('onboarded', 'alighted') AND trip_id IS NOT NULL),
legs AS (SELECT user_id, trip_id, onboarded_at,
                   CASE WHEN lag(onboarded_at) OVER w IS NULL
                          OR date_diff('microsecond', lag(onboarded_at) OVER w, onboarded_at) > 3600000000
                        THEN 1 ELSE 0 END AS opens
            FROM valid_boardings WHERE user_id IS NOT NULL AND onboarded_at IS NOT NULL
            WINDOW w AS (PARTITION BY user_id ORDER BY onboarded_at)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY onboarded_at
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS journey FROM legs)
SELECT user_id, min(onboarded_at) AS journey_start, max(onboarded_at) AS journey_end, count(*) AS legs,
       count(DISTINCT trip_id) AS distinct_trips
FROM numbered GROUP BY user_id, journey
