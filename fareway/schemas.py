"""Explicit schemas and per-table specifications.

Every landed table carries the source columns of one export plus two load
columns: ``_load_id`` numbers load runs in time order and ``_loaded_at`` is the
start time of that run.  Extraction stamps ``version_ts`` on every table but
boardings, whose version is derived from their audit times alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = T.StringType()
TS = T.TimestampNTZType()
DOUBLE = T.DoubleType()
MONEY = T.DecimalType(18, 2)
INT = T.IntegerType()
LONG = T.LongType()
BOOL = T.BooleanType()

LOAD_ID = "_load_id"
LOADED_AT = "_loaded_at"
VERSION_TS = "version_ts"


def _struct(*columns: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


BOARDING_RECORDS = _struct(
    ("id", STRING), ("trip_id", STRING), ("user_id", STRING), ("payment_txn_id", STRING),
    ("onboard_stage_id", STRING), ("verified_by_id", STRING), ("alighted_at", TS),
    ("alight_stage_id", STRING), ("onboarded_at", TS), ("seat_number", STRING),
    ("created_at", TS), ("updated_at", TS), ("status", STRING),
    ("alighting_distance", DOUBLE), ("boarding_distance", DOUBLE), ("passenger_name", STRING),
)

PAYMENT_TRANSACTIONS = _struct(
    ("id", STRING), ("user_id", STRING), ("ticket_id", STRING), ("pass_id", STRING),
    ("amount", MONEY), ("currency", STRING), ("external_id", STRING), ("reference_id", STRING),
    ("payment_method", STRING), ("status", STRING), ("financial_transaction_id", STRING),
    ("franchise_id", STRING), ("created_at", TS), ("updated_at", TS),
)

TRIPS = _struct(
    ("id", STRING), ("bus_id", STRING), ("route_id", STRING), ("driver_id", STRING),
    ("conductor_id", STRING), ("departure_time", TS), ("arrival_time", TS),
    ("created_at", TS), ("updated_at", TS), ("status", STRING), ("passenger_count", INT),
    ("total_passengers_carried", INT), ("start_mileage", DOUBLE), ("end_mileage", DOUBLE),
    ("distance_covered", DOUBLE), ("direction", STRING), ("billing_method", STRING),
    ("franchise_id", STRING),
)

ROUTES = _struct(
    ("route_id", STRING), ("route_code", STRING), ("name", STRING), ("distance_km", DOUBLE),
    ("fare_amount", MONEY), ("city_id", STRING), ("stage_ids", STRING), ("created_at", TS),
    ("updated_at", TS), ("deployment_type", STRING), ("number_of_stages", INT),
    ("max_fare", MONEY), ("destination_city_id", STRING), ("start_stage_name", STRING),
    ("end_stage_name", STRING), ("status", STRING), ("start_coordinates", STRING),
    ("end_coordinates", STRING), ("deleted_at", TS), ("stage_buffer", DOUBLE),
    ("price_km", MONEY), ("franchise_id", STRING),
)

FINANCIAL_TRANSACTIONS = _struct(
    ("financial_transaction_id", STRING), ("provider", STRING), ("amount", MONEY), ("fee_amount", MONEY),
    ("currency", STRING), ("status", STRING), ("settled_at", TS), ("created_at", TS), ("updated_at", TS),
)

STAGE_EVENTS = _struct(
    ("id", STRING), ("trip_id", STRING), ("bus_id", STRING), ("stage_id", STRING), ("stage_sequence", INT),
    ("event_type", STRING), ("event_time", TS), ("created_at", TS), ("updated_at", TS),
)

BUSES = _struct(
    ("id", STRING), ("bus_type_id", STRING), ("city_id", STRING), ("plate_number", STRING),
    ("fleet_number", STRING), ("capacity", INT), ("standing", INT), ("seating", INT),
    ("has_ac", BOOL), ("has_wifi", BOOL), ("created_at", TS), ("updated_at", TS),
    ("status", STRING), ("franchise_id", STRING),
)

LOAD_COLUMNS = _struct((LOAD_ID, LONG), (LOADED_AT, TS))


@dataclass(frozen=True)
class TableSpec:
    """How one source table is extracted, stored and versioned.

    ``window`` is ``"after"`` (changed strictly after the cutoff), ``"since"``
    (changed at or after it) or ``"all"`` (full snapshot).  ``stamps_version``
    says whether extraction adds ``version_ts``; boardings are versioned by
    ``coalesce(updated_at, created_at)`` instead.  ``opaque`` names columns that
    a source database keeps in types of its own and that are text here.
    """

    name: str
    key: str
    source: T.StructType
    window: str
    stamps_version: bool = True
    opaque: tuple[str, ...] = ()

    @property
    def landed(self) -> T.StructType:
        """Schema of the landed table: source columns plus load columns."""
        return T.StructType(list(self.source.fields) + list(LOAD_COLUMNS.fields))

    @property
    def extracted(self) -> T.StructType:
        """Schema of an extract appended to the raw table."""
        fields = list(self.source.fields)
        if self.stamps_version:
            fields.append(T.StructField(VERSION_TS, TS, True))
        fields.append(T.StructField(LOAD_ID, LONG, True))
        return T.StructType(fields)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.source.fields]


BOARDINGS_SPEC = TableSpec("boarding_records", "id", BOARDING_RECORDS, "after", stamps_version=False)
PAYMENTS_SPEC = TableSpec("payment_transactions", "id", PAYMENT_TRANSACTIONS, "after")
TRIPS_SPEC = TableSpec("trips", "id", TRIPS, "since", opaque=("status", "direction", "billing_method"))
ROUTES_SPEC = TableSpec("routes", "route_id", ROUTES, "all", opaque=("stage_ids", "start_coordinates", "end_coordinates"))
BUSES_SPEC = TableSpec("buses", "id", BUSES, "all", opaque=("status",))
SETTLEMENTS_SPEC = TableSpec("financial_transactions", "financial_transaction_id", FINANCIAL_TRANSACTIONS, "after")
STAGE_EVENTS_SPEC = TableSpec("stage_events", "id", STAGE_EVENTS, "after")

TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (BOARDINGS_SPEC, PAYMENTS_SPEC, TRIPS_SPEC, ROUTES_SPEC, BUSES_SPEC, SETTLEMENTS_SPEC, STAGE_EVENTS_SPEC)
}

# The four tables a refresh loads; buses are an opt-in extract read by no mart.
REFRESH_TABLES = ("boarding_records", "payment_transactions", "trips", "routes")
