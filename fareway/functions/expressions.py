"""Column expressions shared by extraction, versioning and the marts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareway.schemas import LOADED_AT, VERSION_TS

# Id meaning "no reference" in every id column.
ZERO_UUID = "00000000-0000-0000-0000-000000000000"

# Label defaults used when a source label is NULL.
DEFAULT_TRIP_LABEL = "unknown"
DEFAULT_CURRENCY = "UGX"
DEFAULT_PAYMENT_METHOD = "UNKNOWN"

# Normalised status values the marts test for.
VALID_BOARDING_STATUSES = ("onboarded", "alighted")
SUCCESSFUL = "successful"
COMPLETED = "completed"
IN_PROGRESS = "in_progress"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip U+0020 spaces at both ends; tabs and no-break spaces stay."""
    return F.btrim(col(c), F.lit(" "))


def normalize_label(c: Column | str, default: str = "", upper: bool = False) -> Column:
    """Default for NULL, then trim spaces, then fold case."""
    trimmed = trim_spaces(F.coalesce(col(c), F.lit(default)))
    return F.upper(trimmed) if upper else F.lower(trimmed)


def boarding_status(c: Column | str = "status") -> Column:
    return normalize_label(c, "")


def payment_status(c: Column | str = "status") -> Column:
    return normalize_label(c, "")


def trip_label(c: Column | str) -> Column:
    return normalize_label(c, DEFAULT_TRIP_LABEL)


def payment_method(c: Column | str = "payment_method") -> Column:
    return normalize_label(c, DEFAULT_PAYMENT_METHOD, upper=True)


def version_stamp(updated_at: str = "updated_at", created_at: str = "created_at",
                  loaded_at: str = LOADED_AT) -> Column:
    """Row version: update time first, then creation time, then load time."""
    return F.coalesce(F.col(updated_at), F.col(created_at), F.col(loaded_at))


def boarding_version() -> Column:
    """Boardings carry no load-time version: update time, then creation time."""
    return F.coalesce(F.col("updated_at"), F.col("created_at"))


def business_date(version: Column | str = VERSION_TS, zone: str = "UTC") -> Column:
    """Reporting day in a time zone: creation time first, never the departure time."""
    time = F.coalesce(F.col("created_at"), F.col("updated_at"), col(version))
    return F.to_date(time if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), time))


def zero_uuid_to_null(c: Column | str) -> Column:
    """Merge the zero UUID and NULL into NULL."""
    return F.nullif(col(c), F.lit(ZERO_UUID))


def is_real_id(c: Column | str) -> Column:
    return col(c).isNotNull() & (col(c) != F.lit(ZERO_UUID))


def revenue_type(pass_id: str = "pass_id", ticket_id: str = "ticket_id") -> Column:
    """``pass`` for a real pass id, else ``ticket`` for a real ticket id, else ``wallet``."""
    return (F.when(is_real_id(pass_id), F.lit("pass"))
            .when(is_real_id(ticket_id), F.lit("ticket"))
            .otherwise(F.lit("wallet")))


def round_half_even_2(x: Column) -> Column:
    """Round a double to 2 places: scale by 100, round half to even, scale back."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in minutes as a double, microseconds kept."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(60_000_000.0)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(1_000_000.0)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(3_600_000_000.0)


def money_sum(c: Column | str = "amount") -> Column:
    """Sum of a DECIMAL(18,2) amount with NULL as 0; the result is DECIMAL(28,2)."""
    return F.sum(F.coalesce(col(c), F.lit(0).cast("decimal(18,2)")))

