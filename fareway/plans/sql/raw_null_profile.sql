-- NULL counts per column of every landed table.
SELECT 'boarding_records' AS table_name, 'id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "id" IS NULL) AS null_rows, count(*) FILTER (WHERE "id" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'boarding_records' AS table_name, 'trip_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "trip_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "trip_id" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'boarding_records' AS table_name, 'user_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "user_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "user_id" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'boarding_records' AS table_name, 'payment_txn_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "payment_txn_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "payment_txn_id" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'boarding_records' AS table_name, 'onboard_stage_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "onboard_stage_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "onboard_stage_id" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'boarding_records' AS table_name, 'verified_by_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "verified_by_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "verified_by_id" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'boarding_records' AS table_name, 'alighted_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "alighted_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "alighted_at" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'boarding_records' AS table_name, 'alight_stage_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "alight_stage_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "alight_stage_id" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'boarding_records' AS table_name, 'onboarded_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "onboarded_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "onboarded_at" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'boarding_records' AS table_name, 'seat_number' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "seat_number" IS NULL) AS null_rows, count(*) FILTER (WHERE "seat_number" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'boarding_records' AS table_name, 'created_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "created_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "created_at" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'boarding_records' AS table_name, 'updated_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "updated_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "updated_at" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'boarding_records' AS table_name, 'status' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "status" IS NULL) AS null_rows, count(*) FILTER (WHERE "status" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'boarding_records' AS table_name, 'alighting_distance' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "alighting_distance" IS NULL) AS null_rows, count(*) FILTER (WHERE "alighting_distance" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'boarding_records' AS table_name, 'boarding_distance' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "boarding_distance" IS NULL) AS null_rows, count(*) FILTER (WHERE "boarding_distance" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'boarding_records' AS table_name, 'passenger_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "passenger_name" IS NULL) AS null_rows, count(*) FILTER (WHERE "passenger_name" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'boarding_records' AS table_name, '_load_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "_load_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "_load_id" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'boarding_records' AS table_name, '_loaded_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "_loaded_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "_loaded_at" IS NULL) / count(*) AS null_fraction FROM boarding_records
UNION ALL
SELECT 'payment_transactions' AS table_name, 'id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "id" IS NULL) AS null_rows, count(*) FILTER (WHERE "id" IS NULL) / count(*) AS null_fraction FROM payment_transactions
UNION ALL
SELECT 'payment_transactions' AS table_name, 'user_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "user_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "user_id" IS NULL) / count(*) AS null_fraction FROM payment_transactions
UNION ALL
SELECT 'payment_transactions' AS table_name, 'ticket_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "ticket_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "ticket_id" IS NULL) / count(*) AS null_fraction FROM payment_transactions
UNION ALL
SELECT 'payment_transactions' AS table_name, 'pass_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "pass_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "pass_id" IS NULL) / count(*) AS null_fraction FROM payment_transactions
UNION ALL
SELECT 'payment_transactions' AS table_name, 'amount' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "amount" IS NULL) AS null_rows, count(*) FILTER (WHERE "amount" IS NULL) / count(*) AS null_fraction FROM payment_transactions
UNION ALL
SELECT 'payment_transactions' AS table_name, 'currency' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "currency" IS NULL) AS null_rows, count(*) FILTER (WHERE "currency" IS NULL) / count(*) AS null_fraction FROM payment_transactions
UNION ALL
SELECT 'payment_transactions' AS table_name, 'external_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "external_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "external_id" IS NULL) / count(*) AS null_fraction FROM payment_transactions
UNION ALL
SELECT 'payment_transactions' AS table_name, 'reference_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "reference_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "reference_id" IS NULL) / count(*) AS null_fraction FROM payment_transactions
UNION ALL
SELECT 'payment_transactions' AS table_name, 'payment_method' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "payment_method" IS NULL) AS null_rows, count(*) FILTER (WHERE "payment_method" IS NULL) / count(*) AS null_fraction FROM payment_transactions
UNION ALL
SELECT 'payment_transactions' AS table_name, 'status' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "status" IS NULL) AS null_rows, count(*) FILTER (WHERE "status" IS NULL) / count(*) AS null_fraction FROM payment_transactions
UNION ALL
SELECT 'payment_transactions' AS table_name, 'financial_transaction_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "financial_transaction_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "financial_transaction_id" IS NULL) / count(*) AS null_fraction FROM payment_transactions
UNION ALL
SELECT 'payment_transactions' AS table_name, 'franchise_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "franchise_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "franchise_id" IS NULL) / count(*) AS null_fraction FROM payment_transactions
UNION ALL
SELECT 'payment_transactions' AS table_name, 'created_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "created_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "created_at" IS NULL) / count(*) AS null_fraction FROM payment_transactions
UNION ALL
SELECT 'payment_transactions' AS table_name, 'updated_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "updated_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "updated_at" IS NULL) / count(*) AS null_fraction FROM payment_transactions
UNION ALL
SELECT 'payment_transactions' AS table_name, '_load_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "_load_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "_load_id" IS NULL) / count(*) AS null_fraction FROM payment_transactions
UNION ALL
SELECT 'payment_transactions' AS table_name, '_loaded_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "_loaded_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "_loaded_at" IS NULL) / count(*) AS null_fraction FROM payment_transactions
UNION ALL
SELECT 'trips' AS table_name, 'id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "id" IS NULL) AS null_rows, count(*) FILTER (WHERE "id" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'bus_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "bus_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "bus_id" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'route_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "route_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "route_id" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'driver_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "driver_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "driver_id" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'conductor_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "conductor_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "conductor_id" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'departure_time' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "departure_time" IS NULL) AS null_rows, count(*) FILTER (WHERE "departure_time" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'arrival_time' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "arrival_time" IS NULL) AS null_rows, count(*) FILTER (WHERE "arrival_time" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'created_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "created_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "created_at" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'updated_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "updated_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "updated_at" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'status' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "status" IS NULL) AS null_rows, count(*) FILTER (WHERE "status" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'passenger_count' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "passenger_count" IS NULL) AS null_rows, count(*) FILTER (WHERE "passenger_count" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'total_passengers_carried' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "total_passengers_carried" IS NULL) AS null_rows, count(*) FILTER (WHERE "total_passengers_carried" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'start_mileage' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "start_mileage" IS NULL) AS null_rows, count(*) FILTER (WHERE "start_mileage" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'end_mileage' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "end_mileage" IS NULL) AS null_rows, count(*) FILTER (WHERE "end_mileage" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'distance_covered' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "distance_covered" IS NULL) AS null_rows, count(*) FILTER (WHERE "distance_covered" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'direction' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "direction" IS NULL) AS null_rows, count(*) FILTER (WHERE "direction" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'billing_method' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "billing_method" IS NULL) AS null_rows, count(*) FILTER (WHERE "billing_method" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, 'franchise_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "franchise_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "franchise_id" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, '_load_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "_load_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "_load_id" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'trips' AS table_name, '_loaded_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "_loaded_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "_loaded_at" IS NULL) / count(*) AS null_fraction FROM trips
UNION ALL
SELECT 'routes' AS table_name, 'route_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "route_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "route_id" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'route_code' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "route_code" IS NULL) AS null_rows, count(*) FILTER (WHERE "route_code" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "name" IS NULL) AS null_rows, count(*) FILTER (WHERE "name" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'distance_km' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "distance_km" IS NULL) AS null_rows, count(*) FILTER (WHERE "distance_km" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'fare_amount' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "fare_amount" IS NULL) AS null_rows, count(*) FILTER (WHERE "fare_amount" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'city_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "city_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "city_id" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'stage_ids' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "stage_ids" IS NULL) AS null_rows, count(*) FILTER (WHERE "stage_ids" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'created_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "created_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "created_at" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'updated_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "updated_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "updated_at" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'deployment_type' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "deployment_type" IS NULL) AS null_rows, count(*) FILTER (WHERE "deployment_type" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'number_of_stages' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "number_of_stages" IS NULL) AS null_rows, count(*) FILTER (WHERE "number_of_stages" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'max_fare' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "max_fare" IS NULL) AS null_rows, count(*) FILTER (WHERE "max_fare" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'destination_city_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "destination_city_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "destination_city_id" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'start_stage_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "start_stage_name" IS NULL) AS null_rows, count(*) FILTER (WHERE "start_stage_name" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'end_stage_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "end_stage_name" IS NULL) AS null_rows, count(*) FILTER (WHERE "end_stage_name" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'status' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "status" IS NULL) AS null_rows, count(*) FILTER (WHERE "status" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'start_coordinates' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "start_coordinates" IS NULL) AS null_rows, count(*) FILTER (WHERE "start_coordinates" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'end_coordinates' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "end_coordinates" IS NULL) AS null_rows, count(*) FILTER (WHERE "end_coordinates" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'deleted_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "deleted_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "deleted_at" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'stage_buffer' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "stage_buffer" IS NULL) AS null_rows, count(*) FILTER (WHERE "stage_buffer" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'price_km' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "price_km" IS NULL) AS null_rows, count(*) FILTER (WHERE "price_km" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, 'franchise_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "franchise_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "franchise_id" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, '_load_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "_load_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "_load_id" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'routes' AS table_name, '_loaded_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "_loaded_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "_loaded_at" IS NULL) / count(*) AS null_fraction FROM routes
UNION ALL
SELECT 'buses' AS table_name, 'id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "id" IS NULL) AS null_rows, count(*) FILTER (WHERE "id" IS NULL) / count(*) AS null_fraction FROM buses
UNION ALL
SELECT 'buses' AS table_name, 'bus_type_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "bus_type_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "bus_type_id" IS NULL) / count(*) AS null_fraction FROM buses
UNION ALL
SELECT 'buses' AS table_name, 'city_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "city_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "city_id" IS NULL) / count(*) AS null_fraction FROM buses
UNION ALL
SELECT 'buses' AS table_name, 'plate_number' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "plate_number" IS NULL) AS null_rows, count(*) FILTER (WHERE "plate_number" IS NULL) / count(*) AS null_fraction FROM buses
UNION ALL
SELECT 'buses' AS table_name, 'fleet_number' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "fleet_number" IS NULL) AS null_rows, count(*) FILTER (WHERE "fleet_number" IS NULL) / count(*) AS null_fraction FROM buses
UNION ALL
SELECT 'buses' AS table_name, 'capacity' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "capacity" IS NULL) AS null_rows, count(*) FILTER (WHERE "capacity" IS NULL) / count(*) AS null_fraction FROM buses
UNION ALL
SELECT 'buses' AS table_name, 'standing' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "standing" IS NULL) AS null_rows, count(*) FILTER (WHERE "standing" IS NULL) / count(*) AS null_fraction FROM buses
UNION ALL
SELECT 'buses' AS table_name, 'seating' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "seating" IS NULL) AS null_rows, count(*) FILTER (WHERE "seating" IS NULL) / count(*) AS null_fraction FROM buses
UNION ALL
SELECT 'buses' AS table_name, 'has_ac' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "has_ac" IS NULL) AS null_rows, count(*) FILTER (WHERE "has_ac" IS NULL) / count(*) AS null_fraction FROM buses
UNION ALL
SELECT 'buses' AS table_name, 'has_wifi' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "has_wifi" IS NULL) AS null_rows, count(*) FILTER (WHERE "has_wifi" IS NULL) / count(*) AS null_fraction FROM buses
UNION ALL
SELECT 'buses' AS table_name, 'created_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "created_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "created_at" IS NULL) / count(*) AS null_fraction FROM buses
UNION ALL
SELECT 'buses' AS table_name, 'updated_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "updated_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "updated_at" IS NULL) / count(*) AS null_fraction FROM buses
UNION ALL
SELECT 'buses' AS table_name, 'status' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "status" IS NULL) AS null_rows, count(*) FILTER (WHERE "status" IS NULL) / count(*) AS null_fraction FROM buses
UNION ALL
SELECT 'buses' AS table_name, 'franchise_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "franchise_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "franchise_id" IS NULL) / count(*) AS null_fraction FROM buses
UNION ALL
SELECT 'buses' AS table_name, '_load_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "_load_id" IS NULL) AS null_rows, count(*) FILTER (WHERE "_load_id" IS NULL) / count(*) AS null_fraction FROM buses
UNION ALL
SELECT 'buses' AS table_name, '_loaded_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "_loaded_at" IS NULL) AS null_rows, count(*) FILTER (WHERE "_loaded_at" IS NULL) / count(*) AS null_fraction FROM buses
