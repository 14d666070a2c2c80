"""Reading landed tables and locating the job's working storage."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fareway.operators.versioning import current_state
from fareway.schemas import TABLES, TableSpec


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, source_dir: str, spec: TableSpec | str) -> DataFrame:
    """Read a landed table with its explicit schema (no inference)."""
    spec = TABLES[spec] if isinstance(spec, str) else spec
    return spark.read.schema(spec.landed).parquet(table_path(source_dir, spec.name))


def stream_landed(spark: SparkSession, path: str, spec: TableSpec | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of a landed table as a stream; the table is one file or a folder to which files are added."""
    spec = TABLES[spec] if isinstance(spec, str) else spec
    reader = spark.readStream.schema(spec.landed)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Only as a pattern may the path of a stream name a file as well as a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job storage")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/fareway/{name}-{uuid.uuid4().hex[:12]}"


class Landed:
    """Landed tables of one source folder, raw and resolved to current state."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def raw(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.source_dir, name)

    def current(self, name: str, deterministic: bool | None = None) -> DataFrame:
        return current_state(self.raw(name), TABLES[name], deterministic)

    @cached_property
    def boardings(self) -> DataFrame:
        return self.current("boarding_records")

    @cached_property
    def payments(self) -> DataFrame:
        return self.current("payment_transactions")

    @cached_property
    def trips(self) -> DataFrame:
        return self.current("trips")

    @cached_property
    def routes(self) -> DataFrame:
        return self.current("routes")

    @cached_property
    def buses(self) -> DataFrame:
        return self.current("buses")
