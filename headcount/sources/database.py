"""Copying the stored tables to a SQL database over JDBC and reading them back.

Writes keep the tables' non-null columns as NOT NULL and batch inserts;
with ``truncate=True`` an existing table keeps its definition (primary key
included) and only its rows are replaced.  Reads split the key range of
``id`` over several connections so a large table is not read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.schema import spec

BATCH_SIZE = 1000


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                truncate: bool = True, partitions: int | None = None) -> None:
    """Replace the rows of a database table with ``df`` (columns of the table's spec)."""
    s = spec(table)
    out = df.select(*s.columns)
    if partitions:
        out = out.repartition(partitions)
    (
        out.write.mode("overwrite")
        .option("truncate", str(truncate).lower())
        .option("batchsize", BATCH_SIZE)
        .option("createTableColumnTypes", ", ".join(
            f"{c} BIGINT" if c in s.integer_columns else f"{c} VARCHAR(32672)" for c in s.columns
        ))
        .jdbc(url, table, properties=properties or {})
    )


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partitions: int = 8) -> DataFrame:
    """Read a database table, split on ``id`` into ``partitions`` ranges."""
    props = properties or {}
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=props).first()
    if bounds is None or bounds.lo is None:
        return spark.read.jdbc(url, table, properties=props)
    df = spark.read.jdbc(
        url, table, column="id", lowerBound=int(bounds.lo), upperBound=int(bounds.hi) + 1,
        numPartitions=partitions, properties=props,
    )
    s = spec(table)
    return df.select(*[F.col(c).cast(f.dataType) for c, f in zip(s.columns, s.schema.fields)])


def copy_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Write each stored table to the database and read the hire table back."""
    for name, df in tables.items():
        write_table(df, url, name, properties)
    spark = next(iter(tables.values())).sparkSession
    return read_table(spark, url, "hired_employees", properties)
