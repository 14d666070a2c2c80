-- Seats held by two passengers at overlapping times.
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
seated AS (SELECT id, trip_id, upper(trim(seat_number, ' ')) AS seat, onboarded_at, alighted_at
              FROM valid_boardings WHERE onboarded_at IS NOT NULL AND seat_number IS NOT NULL
                AND upper(trim(seat_number, ' ')) NOT IN ('', 'STANDING')),
pairs AS (SELECT a.trip_id, a.seat, count(*) AS overlapping_pairs FROM seated a JOIN seated b
             ON a.trip_id = b.trip_id AND a.seat = b.seat AND a.id < b.id
             AND greatest(a.onboarded_at, b.onboarded_at)
                 < least(coalesce(a.alighted_at, TIMESTAMP '9999-12-31'), coalesce(b.alighted_at, TIMESTAMP '9999-12-31'))
             GROUP BY 1, 2)
SELECT s.trip_id, s.seat, count(*) AS boardings, any_value(p.overlapping_pairs) AS overlapping_pairs
FROM seated s JOIN pairs p ON p.trip_id = s.trip_id AND p.seat = s.seat GROUP BY 1, 2
