"""Avro snapshots of the stored tables.

A snapshot holds exactly a table's rows under its fixed record schema
(``Department``, ``Job``, ``HiredEmployee``): fields in table order, none
nullable, integers 32-bit, uncompressed.  Snapshots live in a store with a
commit log (``sources.warehouse``), so a new snapshot replaces the previous
one only once it is completely written: a backup that fails (a value beyond
32 bits, a null) leaves the previous snapshot as it was.

Spark's Avro source is addressed by its class name, or by the short name
``avro`` where another class provides it.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from headcount.schema import spec
from headcount.sources.warehouse import Warehouse

AVRO_FORMATS = ("org.apache.spark.sql.avro.AvroFileFormat", "avro")


@cache
def avro_format(spark: SparkSession) -> str:
    """The name under which this session can read and write Avro."""
    for name in AVRO_FORMATS:
        try:
            spark.read.format(name).schema("x int").load([]).limit(0).collect()
            return name
        except Exception as exc:  # an unregistered short name fails to resolve
            if "DATA_SOURCE_NOT_FOUND" in str(exc) or "Failed to find data source" in str(exc):
                continue
            return name
    raise RuntimeError("no Avro data source on the classpath")


def snapshot_store(spark: SparkSession, root: str, fresh: bool = False) -> Warehouse:
    """Snapshots under ``root``; ``fresh`` when the folder was just chosen and is empty."""
    return Warehouse(spark, root, avro_format(spark), fresh)


_INT_RANGE = (-(2**31), 2**31 - 1)


def _narrowed(c: str, table: str, integer_type: str):
    """The column cast to ``integer_type``; a value beyond 32 bits fails the job
    whatever the session's ANSI setting (a plain cast may wrap silently)."""
    if integer_type != "int":
        return F.col(c).cast(integer_type).alias(c)
    fits = F.col(c).between(*_INT_RANGE) | F.col(c).isNull()
    message = F.lit(f"{table}.{c} value beyond 32 bits: ")
    return F.when(fits, F.col(c).cast("int")).otherwise(
        F.raise_error(F.concat(message, F.col(c).cast("string")))
    ).alias(c)


def to_snapshot_rows(df: DataFrame, table: str, integer_type: str = "int") -> DataFrame:
    """The table's columns in order, integers cast to ``integer_type`` (a value beyond it fails)."""
    s = spec(table)
    return df.select(*[_narrowed(c, table, integer_type) if c in s.integer_columns else F.col(c) for c in s.columns])


def write_snapshot(store: Warehouse, table: str, df: DataFrame, integer_type: str = "int") -> int:
    """Write a new snapshot of ``df`` for ``table`` and return its record count."""
    s = spec(table)
    counted = Observation(f"snapshot_{table}")
    rows = to_snapshot_rows(df, table, integer_type).observe(counted, F.count(F.lit(1)).alias("rows"))
    store.replace(table, rows, avroSchema=s.avro_schema(integer_type), compression="uncompressed")
    return counted.get["rows"]


def read_snapshot(store: Warehouse, table: str, path: str | None = None) -> DataFrame:
    """The current snapshot of ``table`` (or the snapshot at ``path``), ids widened to 64 bits.

    A missing snapshot is an error.
    """
    s = spec(table)
    if path is None:
        paths = store.current_paths(table)
        if not store.exists(table):
            raise FileNotFoundError(f"backup not found for table {table}")
        if not paths:
            return store.spark.createDataFrame([], s.schema)
    else:
        paths = [path]
    raw = store.spark.read.format(store.fmt).load(paths)
    return raw.select(*[F.col(c).cast(f.dataType) for c, f in zip(s.columns, s.schema.fields)])
