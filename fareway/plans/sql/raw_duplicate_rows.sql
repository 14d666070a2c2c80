-- Exact repeats and re-sent copies per landed table.
SELECT 'boarding_records' AS table_name, (SELECT count(*) FROM boarding_records) AS total_rows,
       (SELECT count(*) FROM boarding_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM boarding_records)) AS exact_duplicates,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM boarding_records)) - (SELECT count(*) FROM (SELECT DISTINCT id, trip_id, user_id, payment_txn_id, onboard_stage_id, verified_by_id, alighted_at, alight_stage_id, onboarded_at, seat_number, created_at, updated_at, status, alighting_distance, boarding_distance, passenger_name FROM boarding_records)) AS resent_copies,
       (SELECT count(DISTINCT id) FROM boarding_records) AS distinct_keys
UNION ALL
SELECT 'payment_transactions' AS table_name, (SELECT count(*) FROM payment_transactions) AS total_rows,
       (SELECT count(*) FROM payment_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_transactions)) AS exact_duplicates,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_transactions)) - (SELECT count(*) FROM (SELECT DISTINCT id, user_id, ticket_id, pass_id, amount, currency, external_id, reference_id, payment_method, status, financial_transaction_id, franchise_id, created_at, updated_at FROM payment_transactions)) AS resent_copies,
       (SELECT count(DISTINCT id) FROM payment_transactions) AS distinct_keys
UNION ALL
SELECT 'trips' AS table_name, (SELECT count(*) FROM trips) AS total_rows,
       (SELECT count(*) FROM trips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips)) AS exact_duplicates,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM trips)) - (SELECT count(*) FROM (SELECT DISTINCT id, bus_id, route_id, driver_id, conductor_id, departure_time, arrival_time, created_at, updated_at, status, passenger_count, total_passengers_carried, start_mileage, end_mileage, distance_covered, direction, billing_method, franchise_id FROM trips)) AS resent_copies,
       (SELECT count(DISTINCT id) FROM trips) AS distinct_keys
UNION ALL
SELECT 'routes' AS table_name, (SELECT count(*) FROM routes) AS total_rows,
       (SELECT count(*) FROM routes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM routes)) AS exact_duplicates,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM routes)) - (SELECT count(*) FROM (SELECT DISTINCT route_id, route_code, name, distance_km, fare_amount, city_id, stage_ids, created_at, updated_at, deployment_type, number_of_stages, max_fare, destination_city_id, start_stage_name, end_stage_name, status, start_coordinates, end_coordinates, deleted_at, stage_buffer, price_km, franchise_id FROM routes)) AS resent_copies,
       (SELECT count(DISTINCT route_id) FROM routes) AS distinct_keys
UNION ALL
SELECT 'buses' AS table_name, (SELECT count(*) FROM buses) AS total_rows,
       (SELECT count(*) FROM buses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM buses)) AS exact_duplicates,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM buses)) - (SELECT count(*) FROM (SELECT DISTINCT id, bus_type_id, city_id, plate_number, fleet_number, capacity, standing, seating, has_ac, has_wifi, created_at, updated_at, status, franchise_id FROM buses)) AS resent_copies,
       (SELECT count(DISTINCT id) FROM buses) AS distinct_keys
