-- Cited payment ids that no payment row carries.
WITH
cur_boardings AS (
  SELECT * EXCLUDE (_loaded_at, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
             ORDER BY coalesce(updated_at, created_at) DESC NULLS LAST, _load_id DESC,
                      trip_id DESC NULLS LAST, user_id DESC NULLS LAST, payment_txn_id DESC NULLS LAST, onboard_stage_id DESC NULLS LAST, verified_by_id DESC NULLS LAST, alighted_at DESC NULLS LAST, alight_stage_id DESC NULLS LAST, onboarded_at DESC NULLS LAST, seat_number DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, status DESC NULLS LAST, alighting_distance DESC NULLS LAST, boarding_distance DESC NULLS LAST, passenger_name DESC NULLS LAST) AS _rn
    FROM boarding_records) WHERE _rn = 1)
SELECT payment_txn_id, count(*) AS boardings, count(DISTINCT trip_id) AS trips
FROM cur_boardings
WHERE payment_txn_id IS NOT NULL AND payment_txn_id <> '00000000-0000-0000-0000-000000000000'
  AND payment_txn_id NOT IN (SELECT id FROM payment_transactions)
GROUP BY 1
