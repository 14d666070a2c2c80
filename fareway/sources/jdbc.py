"""Relational sources and sinks over JDBC.

A source table is read in parallel as disjoint range queries on an immutable
timestamp (the creation time).  The mutable update time is not used for the
split: partitions do not share a snapshot, and a row updated between two range
queries could be missed or read twice.  Timestamps are read without a zone,
columns are cast to the table's explicit schema, and filters such as the
extraction cutoff are pushed into the database query.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.schemas import LOAD_COLUMNS, TABLES, TableSpec

AS_TEXT = "_as_text"


def range_predicates(column: str, lower: str, upper: str, partitions: int) -> list[str]:
    """WHERE clauses splitting ``column`` into ``partitions`` equal time ranges.

    The first range also takes NULLs and everything before ``lower``; the last
    takes everything from its start on.  Identifiers are quoted and literals
    use standard SQL casts, so the clauses run on any SQL database.
    """
    start, end = dt.datetime.fromisoformat(lower), dt.datetime.fromisoformat(upper)
    step = (end - start) / partitions
    bounds = [start + step * i for i in range(partitions + 1)]
    quoted = f'"{column}"'
    clauses = []
    for i in range(partitions):
        parts = []
        if i > 0:
            parts.append(f"{quoted} >= CAST('{bounds[i].isoformat(sep=' ')}' AS TIMESTAMP)")
        if i < partitions - 1:
            parts.append(f"{quoted} < CAST('{bounds[i + 1].isoformat(sep=' ')}' AS TIMESTAMP)")
        clause = " AND ".join(parts) or "1 = 1"
        clauses.append(f"({clause}) OR {quoted} IS NULL" if i == 0 else clause)
    return clauses


def with_source_text(table: str, columns: Sequence[str], text_type: str) -> str:
    """A query of ``table`` in which the database itself turns ``columns`` into text, under names of their own."""
    casts = "".join(f', CAST(source_rows."{c}" AS {text_type}) AS "{c}{AS_TEXT}"' for c in columns)
    return f"(SELECT source_rows.*{casts} FROM {table} source_rows) with_text"


def read_jdbc(spark: SparkSession, url: str, table: str, spec: TableSpec | str, *,
              partition_column: str = "created_at", lower: str | None = None, upper: str | None = None,
              partitions: int = 1, text_type: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` from a database in the landed layout of ``spec``.

    An ordinary source table has no load columns; the load that appends its rows adds them.

    Arrays, points and enumerations keep the database's own text form if ``text_type`` names its type for text
    (``text`` in PostgreSQL); without it, Spark turns what it reads into text.

    With ``partitions > 1`` the read is split into that many range queries on
    ``partition_column`` between ``lower`` and ``upper``.
    """
    spec = TABLES[spec] if isinstance(spec, str) else spec
    props = {"preferTimestampNTZ": "true", **(options or {})}
    if text_type and spec.opaque:
        table = with_source_text(table, spec.opaque, text_type)
    if partitions > 1:
        raw = spark.read.jdbc(url, table, predicates=range_predicates(partition_column, lower, upper, partitions),
                              properties=props)
    else:
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
        for key, value in props.items():
            reader = reader.option(key, value)
        raw = reader.load()
    present = {c.lower(): c for c in raw.columns}
    columns = []
    for field in spec.landed.fields:
        if field.name in LOAD_COLUMNS.names and field.name not in present:
            continue
        name = present.get(f"{field.name}{AS_TEXT}", present.get(field.name.lower()))
        c, same = F.col(name), raw.schema[name].dataType == field.dataType
        columns.append((c if same else c.cast(field.dataType)).alias(field.name))
    return raw.select(*columns)


def append_jdbc(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None) -> None:
    """Append rows to a database table by column name; executors write in parallel."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
