"""Version resolution over append-only logs.

Raw tables only grow: every load appends the rows it exported, so a key can
hold several versions, re-sent copies and exact repeats.  These operators turn
such a log into current state, into a version history, or into the state known
at an instant.

``latest_version`` uses ``row_number() = 1`` over a window partitioned by the
key.  Spark plans this as a partial ``WindowGroupLimit`` before the shuffle, so
every map task keeps at most one row per key and a key holding a large share of
the rows never reaches one reducer as more than one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions import expressions as X
from fareway.schemas import LOAD_ID, VERSION_TS, TableSpec


# Session option: when "true", rows tied on version and load are told apart by
# their full content, so reruns keep the same row.  It makes every resolution
# read and shuffle all columns, so it is off by default: without it, any one of
# the tied rows is kept and scans read only the columns a query uses.
DETERMINISTIC_TIES = "fareway.deterministicTies"


def deterministic_ties(df: DataFrame) -> bool:
    return df.sparkSession.conf.get(DETERMINISTIC_TIES, "false").lower() == "true"


def _ordering(order: Sequence[Column | str]) -> list[Column]:
    """Descending order where NULL ranks below every value."""
    return [X.col(c).desc_nulls_last() for c in order]


def latest_version(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str],
                   tie_break: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (compared left to right).

    NULLs in an ordering column rank lowest.  Rows still tied are told apart
    by the ``tie_break`` columns, greatest first, so that reruns keep the same
    row; exact repeats collapse.  The extra keys are compared only on ties.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*_ordering(list(order) + list(tie_break)))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_version(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``version_ts`` to a landed table unless it already carries one."""
    if not spec.stamps_version or VERSION_TS in df.columns:
        return df
    return df.withColumn(VERSION_TS, X.version_stamp())


def version_order(spec: TableSpec, df: DataFrame) -> list[Column]:
    """Ordering that picks the current row of ``spec``'s table."""
    if spec.stamps_version:
        version = F.col(VERSION_TS) if VERSION_TS in df.columns else X.version_stamp()
    else:
        version = X.boarding_version()
    return [version, F.col(LOAD_ID)]


def current_state(df: DataFrame, spec: TableSpec, deterministic: bool | None = None) -> DataFrame:
    """Newest version of every key of a landed or raw table.

    Returns the source columns of the kept row, then ``version_ts`` (for every
    table but boardings), then ``_load_id``.  ``deterministic`` breaks ties on
    version and load by full row content; by default the session option
    decides.  Jobs that return whole rows read every column anyway and pass
    ``True``.
    """
    df = with_version(df, spec)
    if deterministic is None:
        deterministic = deterministic_ties(df)
    ties = [c for c in spec.columns if c != spec.key] if deterministic else []
    resolved = latest_version(df, spec.key, version_order(spec, df), ties)
    out = spec.columns + ([VERSION_TS] if spec.stamps_version else []) + [LOAD_ID]
    return resolved.select(*out)


def version_history(df: DataFrame, key: str, version: Column | str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Distinct versions of every key: one row per (key, version).

    Exact repeats collapse and, among rows sharing key and version, the one
    with the greatest ``_load_id`` is kept (then the greatest ``tie_break``).
    """
    ties = tie_break if deterministic_ties(df) else []
    return latest_version(df.withColumn("_version", X.col(version)), [key, "_version"],
                          [F.col(LOAD_ID)], ties).drop("_version")


def as_of(df: DataFrame, spec: TableSpec, instant: str, loaded_at: str = "_loaded_at") -> DataFrame:
    """State of each key at ``instant`` as known from rows landed by then."""
    df = with_version(df, spec)
    cutoff = F.lit(instant).cast("timestamp_ntz")
    known = df.where((F.col(VERSION_TS) <= cutoff) & (F.col(loaded_at) <= cutoff))
    ties = [c for c in spec.columns if c != spec.key] if deterministic_ties(df) else []
    return latest_version(known, spec.key, [F.col(VERSION_TS), F.col(LOAD_ID)], ties)

