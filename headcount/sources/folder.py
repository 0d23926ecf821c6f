"""Reading the tables of a hiring data folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``:
the stored tables (``dept_store``, ``job_store``, ``hire_store``), the raw
export lines (``dept_lines``, ``job_lines``, ``hire_lines``), the JSON ingest
requests (``ingest_requests``) and the reject log of earlier runs
(``reject_log``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headcount.operators.partitioning import spread
from headcount.schema import DEPARTMENTS, HIRED_EMPLOYEES, JOBS

# Dataset name of each stored table inside a data folder.
STORE_DATASETS = {DEPARTMENTS.name: "dept_store", JOBS.name: "job_store", HIRED_EMPLOYEES.name: "hire_store"}
# Dataset name of each export's raw lines inside a data folder.
LINE_DATASETS = {DEPARTMENTS.name: "dept_lines", JOBS.name: "job_lines", HIRED_EMPLOYEES.name: "hire_lines"}


def dataset_path(folder: str, dataset: str) -> str:
    return f"{folder.rstrip('/')}/{dataset}.parquet"


def read_dataset(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    return spark.read.parquet(dataset_path(folder, dataset))


def read_store(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A stored table (departments, jobs or hired_employees) of the folder."""
    return read_dataset(spark, folder, STORE_DATASETS[table])


def read_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The raw export lines of a table."""
    return spread(read_dataset(spark, folder, LINE_DATASETS[table]))


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_dataset(spark, folder, "ingest_requests"))


def read_reject_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_dataset(spark, folder, "reject_log")


def dataset_pattern(folder: str, dataset: str) -> str:
    """A path pattern matching the dataset whether it is one file or a folder of files.

    File stream sources need a directory or a pattern, not a single file.
    """
    return f"{folder.rstrip('/')}/{dataset}.parque[t]"


def schema_of(spark: SparkSession, folder: str, dataset: str):
    return read_dataset(spark, folder, dataset).schema
