"""Runnable jobs: each takes a Spark session and the folder of landed tables.

Every job reads the landed Parquet tables (``<source_dir>/<table>.parquet``),
resolves them as needed and returns a lazy DataFrame; jobs that maintain
stored tables write below the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fareway.operators import history
from fareway.functions import expressions as X
from fareway.operators.versioning import as_of, current_state
from fareway.plans import analytics, approx, checks, incremental, maintenance, marts, models, network, planning, quality, reconciliation, refresh, stages, statements
from fareway.schemas import BOARDING_RECORDS, REFRESH_TABLES, TABLES
from fareway.sources import sinks
from fareway.sources.compaction import CompactedTables
from fareway.sources.erasure import StoredTables, forget_riders
from fareway.sources.extract import DEFAULT_CUTOFF, Warehouse
from fareway.sources.tables import Landed, new_run_dir, read_landed, stream_landed, table_path
from fareway.streaming import payments as payments_stream
from fareway.streaming import stage_windows

log = logging.getLogger(__name__)

EXPORT_SCHEMA = T.StructType(
    [f for f in BOARDING_RECORDS.fields if f.name != "passenger_name"]
    + [T.StructField("boarding_date", T.DateType(), True)])


# Current state of the landed logs.

def current_boarding_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest version of every boarding."""
    return Landed(spark, source_dir).current("boarding_records", deterministic=True)


def current_payment_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest version of every payment."""
    return Landed(spark, source_dir).current("payment_transactions", deterministic=True)


def current_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest version of every trip."""
    return Landed(spark, source_dir).current("trips", deterministic=True)


def current_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest version of every route, soft-deleted ones included."""
    return Landed(spark, source_dir).current("routes", deterministic=True)


def current_buses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest version of every bus."""
    return Landed(spark, source_dir).current("buses", deterministic=True)


# Extraction into a fresh warehouse.

def _extract_into_warehouse(spark: SparkSession, source_dir: str, name: str, cutoff: str) -> DataFrame:
    warehouse = Warehouse(spark, new_run_dir(spark, f"extract_{name}")).create([name])
    warehouse.load(read_landed(spark, source_dir, name), name, cutoff)
    return warehouse.read_raw(name)


def extract_boarding_records(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Boardings changed strictly after the cutoff, appended to a raw table."""
    return _extract_into_warehouse(spark, source_dir, "boarding_records", cutoff)


def extract_payment_transactions(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Payments changed strictly after the cutoff, version-stamped and appended."""
    return _extract_into_warehouse(spark, source_dir, "payment_transactions", cutoff)


def extract_trips(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Trips changed at or after the cutoff, version-stamped and appended."""
    return _extract_into_warehouse(spark, source_dir, "trips", cutoff)


def extract_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full route snapshot, soft-deleted rows included, version-stamped and appended."""
    return _extract_into_warehouse(spark, source_dir, "routes", DEFAULT_CUTOFF)


def extract_buses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full bus snapshot, version-stamped and appended."""
    return _extract_into_warehouse(spark, source_dir, "buses", DEFAULT_CUTOFF)


# Marts over the landed tables.

def trip_passenger_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.trip_passenger_summary(Landed(spark, source_dir).boardings)


def payment_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.payment_status_summary(Landed(spark, source_dir).payments)


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.daily_revenue(Landed(spark, source_dir).payments)


def revenue_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.revenue_by_type(Landed(spark, source_dir).payments)


def revenue_by_franchise(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.revenue_by_franchise(marts.daily_revenue(Landed(spark, source_dir).payments))


def route_context(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.route_context(Landed(spark, source_dir).routes)


def trip_context(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.trip_context(Landed(spark, source_dir).trips)


def trip_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return marts.trip_revenue_summary(t.boardings, t.payments)


def trip_passenger_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return marts.trip_passenger_revenue_summary(marts.trip_boarding_rollup(t.boardings, t.payments))


def trip_operations_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations(Landed(spark, source_dir))


def operations(t: Landed) -> DataFrame:
    """Trip operations mart over one set of landed tables."""
    return marts.trip_operations_summary(
        marts.trip_context(t.trips), marts.trip_boarding_rollup(t.boardings, t.payments))


def daily_operations_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.daily_operations_summary(operations(Landed(spark, source_dir)))


def trip_operations_route_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return marts.trip_operations_route_enriched(operations(t), marts.route_context(t.routes))


def route_performance_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    enriched = marts.trip_operations_route_enriched(operations(t), marts.route_context(t.routes))
    return marts.route_performance_summary(enriched)


# Control checks.

def check_raw_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    names = list(checks.RAW_CHECK_NAMES)
    return checks.check_raw_counts({n: t.raw(n) for n in names}, {n: TABLES[n].key for n in names})


def check_trip_operations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_trip_operations(operations(Landed(spark, source_dir)))


def check_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_daily_revenue(marts.daily_revenue(Landed(spark, source_dir).payments))


def check_payment_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_payment_status(marts.payment_status_summary(Landed(spark, source_dir).payments))


def source_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.source_row_count(read_landed(spark, source_dir, "boarding_records"))


def revenue_agreement_check(spark: SparkSession, source_dir: str) -> DataFrame:
    payments = Landed(spark, source_dir).payments
    daily = marts.daily_revenue(payments)
    return checks.revenue_agreement_check(
        marts.payment_status_summary(payments), daily, marts.revenue_by_type(payments),
        marts.revenue_by_franchise(daily))


# Demand, service and fleet analytics.

def hourly_boardings_by_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.hourly_boardings_by_stage(Landed(spark, source_dir).boardings)


def stage_origin_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.stage_origin_destination(Landed(spark, source_dir).boardings)


def ride_duration_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return analytics.ride_duration_by_route(t.boardings, t.trips)


def route_headways(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.route_headways(Landed(spark, source_dir).trips)


def bus_daily_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return analytics.bus_daily_utilization(operations(t), t.buses)


def fleet_by_franchise(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.fleet_by_franchise(Landed(spark, source_dir).buses)


def driver_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.driver_daily_activity(Landed(spark, source_dir).trips)


def rider_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.rider_activity(Landed(spark, source_dir).boardings)


def top_routes_by_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_routes_by_passengers(operations(Landed(spark, source_dir)))


def weekly_route_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.weekly_route_ranking(operations(Landed(spark, source_dir)))


def daily_ridership_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_ridership_change(marts.daily_operations_summary(operations(Landed(spark, source_dir))))


# Revenue analytics.

def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_rollup(marts.daily_revenue(Landed(spark, source_dir).payments))


def running_revenue_by_franchise(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.running_revenue_by_franchise(marts.daily_revenue(Landed(spark, source_dir).payments))


def payment_settlement_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.payment_settlement_delay(Landed(spark, source_dir).payments)


def revenue_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_by_currency(Landed(spark, source_dir).payments)


def payment_method_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.payment_method_share(Landed(spark, source_dir).payments)


def stratified_payment_audit_sample(spark: SparkSession, source_dir: str, sample_size: int = 20,
                                    seed: int = 7) -> DataFrame:
    return analytics.stratified_payment_audit_sample(Landed(spark, source_dir).payments, sample_size, seed)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collected payments against settled transactions, with the money on either side that has no match."""
    t = Landed(spark, source_dir)
    return reconciliation.payment_reconciliation(t.payments, t.current("financial_transactions"))


def allocate_revenue_to_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return reconciliation.allocate_revenue_to_routes(t.payments, t.boardings, t.trips)


def issue_franchise_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close the books of every week for which payments have landed; returns the statements issued."""
    payments = read_landed(spark, source_dir, "payment_transactions")
    issued = statements.FranchiseStatements(spark, new_run_dir(spark, "franchise_statements"))
    issued.catch_up(payments)
    return issued.read()


# Fares and fleet.

def peak_vehicle_requirement(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return planning.peak_vehicle_requirement(marts.trip_context(t.trips), t.buses)


def fare_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return planning.fare_change_impact(t.raw("routes"), operations(t))


# Service along the routes.

def route_section_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passengers aboard on every section of every live route."""
    t = Landed(spark, source_dir)
    placed = stages.placed_boardings(t.boardings, t.trips, t.routes)
    log.info("route sections: %d valid boardings could not be placed", placed.where("left is null").count())
    return stages.route_section_loads(placed, t.routes)


def stop_dwell_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return stages.stop_dwell_times(Landed(spark, source_dir).current("stage_events"))


def stage_headways(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return stages.stage_headways(t.current("stage_events"), t.trips)


def arrival_time_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes that buses still need to their last stage, forecast at every stage of the last week."""
    t = Landed(spark, source_dir)
    return stages.arrival_time_forecast(t.current("stage_events"), t.trips)


# Referential and consistency checks.

def trips_without_boardings(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return analytics.trips_without_boardings(t.trips, t.boardings)


def orphan_boardings(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return analytics.orphan_boardings(marts.trip_passenger_summary(t.boardings), t.raw("trips"))


def dangling_payment_references(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return analytics.dangling_payment_references(t.boardings, t.raw("payment_transactions"))


def trips_without_live_route(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return analytics.trips_without_live_route(t.trips, t.routes)


def passenger_count_discrepancy(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.passenger_count_discrepancy(operations(Landed(spark, source_dir)))


def trip_mileage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.trip_mileage_check(Landed(spark, source_dir).trips)


# Landing quality.

LANDED_TABLES = ("boarding_records", "payment_transactions", "trips", "routes", "buses")


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    t = Landed(spark, source_dir)
    return {name: t.raw(name) for name in LANDED_TABLES}


def _keys() -> dict[str, str]:
    return {name: TABLES[name].key for name in LANDED_TABLES}


def load_batch_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.load_batch_counts(_raw_tables(spark, source_dir), _keys())


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_arrival_profile(_raw_tables(spark, source_dir))


def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_null_profile(_raw_tables(spark, source_dir))


def raw_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.raw_duplicate_rows(_raw_tables(spark, source_dir), _keys())


def quarantine_invalid_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Divert landed payments that cannot be versioned or valued; returns the quarantined rows."""
    run = new_run_dir(spark, "quarantine_invalid_payments")
    report = sinks.quarantine_payments(read_landed(spark, source_dir, "payment_transactions"),
                                       f"{run}/clean", f"{run}/quarantine")
    log.info("quarantine: %d clean rows, rejected %s", report.clean_rows, report.rejected)
    return spark.read.parquet(f"{run}/quarantine").select("id", "_load_id", "reason")


def boardings_export_without_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish current boardings without passenger names, partitioned by boarding day."""
    run = new_run_dir(spark, "boardings_export")
    sinks.export_without_personal_data(Landed(spark, source_dir).boardings, run)
    return spark.read.schema(EXPORT_SCHEMA).parquet(run)


# Version history.

def payment_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.payment_status_transitions(read_landed(spark, source_dir, "payment_transactions"))


def refunds_after_success(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return history.refunds_after_success(t.raw("payment_transactions"), t.payments)


def route_history_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.route_history_intervals(read_landed(spark, source_dir, "routes"))


def trips_as_of(spark: SparkSession, source_dir: str, instant: str = "2026-04-01 00:00:00") -> DataFrame:
    state = as_of(read_landed(spark, source_dir, "trips"), TABLES["trips"], instant)
    return state.select("id", "route_id", "franchise_id", X.trip_label("status").alias("trip_status"),
                        "departure_time", "version_ts", "_load_id")


def out_of_order_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.out_of_order_versions(read_landed(spark, source_dir, "payment_transactions"))


# Refresh runs.

def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_landed(spark, source_dir, name) for name in REFRESH_TABLES}


def refresh_warehouse(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Full refresh into an empty warehouse; returns the route performance mart."""
    warehouse = Warehouse(spark, new_run_dir(spark, "refresh")).create(REFRESH_TABLES)
    result = refresh.refresh(_sources(spark, source_dir), warehouse, cutoff)
    return result.marts["route_performance_summary"]


def refresh_restart_after_stop(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """A refresh stopped after two loads, then rerun in full; returns the raw count check."""
    warehouse = Warehouse(spark, new_run_dir(spark, "refresh_restart")).create(REFRESH_TABLES)
    sources = _sources(spark, source_dir)
    refresh.load_tables(warehouse, sources, cutoff, REFRESH_TABLES[:2])
    rerun = warehouse.next_load_id(*REFRESH_TABLES[:2])
    result = refresh.refresh(sources, warehouse, cutoff, load_id=rerun)
    return result.checks["check_raw_counts"]


def publish_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the thirteen marts over a warehouse, then load the tables; returns the rows that each view shows by then."""
    warehouse = Warehouse(spark, new_run_dir(spark, "publish_marts")).create(REFRESH_TABLES)
    views = refresh.publish_marts(refresh.warehouse_marts(warehouse))
    refresh.load_tables(warehouse, _sources(spark, source_dir), None, REFRESH_TABLES)
    return refresh.mart_row_counts(views, spark)


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay trips load by load with incremental extraction; returns current trips."""
    warehouse = Warehouse(spark, new_run_dir(spark, "incremental_refresh")).create(["trips"])
    incremental.replay_incremental(spark, read_landed(spark, source_dir, "trips"), warehouse, TABLES["trips"])
    current = current_state(warehouse.read_raw("trips"), TABLES["trips"])
    return current.select("id", "route_id", "status", "franchise_id", "created_at", "updated_at",
                          "version_ts", "_load_id")


def upsert_current_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge payments into a stored current-state table one load per commit."""
    spec = TABLES["payment_transactions"]
    store = incremental.current_state_store(spark, new_run_dir(spark, "current_payments"), spec)
    stored = incremental.upsert_by_load(read_landed(spark, source_dir, spec.name), store, spec)
    return stored.select("id", "status", "amount", "franchise_id", "created_at", "updated_at",
                         "version_ts", "_load_id")


def maintain_route_performance(spark: SparkSession, source_dir: str, days_per_run: int = 7) -> DataFrame:
    """Replay the landed tables in runs of some days, each rewriting only the days of the stored mart that it can change."""
    tables = {name: read_landed(spark, source_dir, name) for name in REFRESH_TABLES}
    mart = maintenance.RoutePerformanceMart(spark, tables, new_run_dir(spark, "route_performance"))
    mart.catch_up(days_per_run)
    return mart.read()


def compact_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every landed table without re-sent copies and read it from there; returns the rows before and after."""
    tables = CompactedTables(spark, source_dir, new_run_dir(spark, "compacted"))
    counts = [(name, *tables.compact(name)) for name in TABLES]
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")


def forget_inactive_riders(spark: SparkSession, source_dir: str, days: int = 28) -> DataFrame:
    """Store boardings and payments, then erase the riders who stopped travelling; returns what was cleared."""
    names = ("boarding_records", "payment_transactions")
    tables = StoredTables(spark, new_run_dir(spark, "forgotten_riders"))
    tables.replace({name: read_landed(spark, source_dir, name) for name in names})
    return forget_riders(tables, days)


# Streaming jobs over the landed tables, drained with an available-now trigger.

def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_current_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream landed payments into a stored current-state table; returns the table once drained."""
    run = new_run_dir(spark, "stream_current_payments")
    store = payments_stream.current_payments_store(spark, run)
    stream = stream_landed(spark, table_path(source_dir, "payment_transactions"), "payment_transactions")
    _drain(payments_stream.start_current_payments(stream, store, f"{run}/checkpoint"))
    return store.read().select(
        "id", "status", "amount", "franchise_id", "created_at", "updated_at", "version_ts", "_load_id")


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the daily revenue mart incrementally from streamed payment versions."""
    run = new_run_dir(spark, "stream_daily_revenue")
    store = payments_stream.current_payments_store(spark, run)
    mart = payments_stream.revenue_mart_store(spark, run)
    stream = stream_landed(spark, table_path(source_dir, "payment_transactions"), "payment_transactions")
    _drain(payments_stream.start_daily_revenue(stream, store, mart, f"{run}/checkpoint"))
    return mart.read()


def stream_stage_boardings_15min(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boardings per stage in 15-minute windows from a stream, late rows dropped."""
    run = new_run_dir(spark, "stream_stage_boardings")
    counter = stage_windows.StageWindowCounts(spark, run)
    stream = stream_landed(spark, table_path(source_dir, "boarding_records"), "boarding_records")
    _drain(counter.start(stream, f"{run}/checkpoint"))
    log.info("stage windows: %d late rows dropped", counter.late_rows)
    return counter.counts()


# The stage network.

def stage_connected_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.stage_connected_components(Landed(spark, source_dir).boardings)


def stage_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.stage_rank(Landed(spark, source_dir).boardings)


def stage_hops_from_terminal(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.stage_hops_from_terminal(Landed(spark, source_dir).boardings)


# Approximate statistics.

def approx_distinct_riders_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return approx.approx_distinct_riders_daily(t.boardings, t.trips)


def approx_ride_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return approx.approx_ride_duration_quantiles(t.boardings, t.trips)


def approx_frequent_od_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_frequent_od_pairs(Landed(spark, source_dir).boardings)


# Journeys and seats.

def rider_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.rider_journeys(Landed(spark, source_dir).boardings)


def seat_double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.seat_double_bookings(Landed(spark, source_dir).boardings)


# Models.

def ridership_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.ridership_forecast(operations(Landed(spark, source_dir)))


def payment_failure_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.payment_failure_model(Landed(spark, source_dir).payments)


def rider_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return models.rider_segments(t.boardings, t.payments)


def trip_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.trip_anomaly_scores(operations(Landed(spark, source_dir)))


def fare_shortfall_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collected against expected fares per live route."""
    t = Landed(spark, source_dir)
    return analytics.fare_shortfall_by_route(t.boardings, t.payments, t.trips, t.routes)
