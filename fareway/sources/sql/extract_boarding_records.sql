-- Boardings changed strictly after the cutoff.
SELECT * EXCLUDE (_loaded_at) FROM boarding_records WHERE updated_at > TIMESTAMP '2026-03-22 00:00:00' OR created_at > TIMESTAMP '2026-03-22 00:00:00'
