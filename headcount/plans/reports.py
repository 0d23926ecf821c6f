"""Hiring reports over the stored tables.

Every report reads hire times through the one ISO-8601 parser, so a hire
that validation accepted is always counted.  Hires are first aggregated by
their integer keys (partial aggregation before the shuffle, so a hot
department costs no more than a cold one), and only the small aggregate is
joined to the department and job lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.datetimes import with_iso_datetime
from headcount.operators.joins import lookup_join
from headcount.operators.partitioning import spread
from headcount.schema import DEPARTMENTS, HIRED_EMPLOYEES, JOBS
from headcount.sources.folder import read_store

DEFAULT_YEAR = 2021
QUARTERS = ["Q1", "Q2", "Q3", "Q4"]


def timed_hires(
    hires: DataFrame, time_basis: str = "utc", columns: tuple[str, ...] = (), fence: bool = False
) -> DataFrame:
    """Hires with ``at``: the UTC instant or the wall-clock time, null when the text is invalid.

    ``time_basis="utc"`` subtracts the written offset; ``"local"`` keeps the
    date and time as written.  Reports count conditionally on ``at`` and
    drop empty groups after aggregating, rather than filtering rows on it:
    a row filter would be pushed into the scan with a copy of the parse.
    ``fence=True`` is for plans where the optimizer infers such a filter
    itself (a later join on a column derived from ``at``).
    """
    if time_basis not in ("utc", "local"):
        raise ValueError("time_basis must be 'utc' or 'local'")
    keep = list(dict.fromkeys([*columns, "datetime"]))
    return with_iso_datetime(spread(hires.select(*keep)), "datetime", fence=fence, **{time_basis: "at"})


def _quarter_counts(at: Column, year: int | None = None) -> list[Column]:
    q = F.quarter(at)
    in_year = F.lit(True) if year is None else (F.year(at) == year)
    return [F.count_if(in_year & (q == i + 1)).alias(name) for i, name in enumerate(QUARTERS)]


def _any_quarter() -> Column:
    return sum((F.col(q) for q in QUARTERS), F.lit(0)) > 0


def _resum_quarters() -> list[Column]:
    return [F.sum(q).cast("bigint").alias(q) for q in QUARTERS]


def _department_lookup(departments: DataFrame) -> DataFrame:
    return departments.select(F.col("id").alias("department_id"), "department")


def _job_lookup(jobs: DataFrame) -> DataFrame:
    return jobs.select(F.col("id").alias("job_id"), "job")


def quarter_pivot(
    hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int | None = DEFAULT_YEAR,
    time_basis: str = "utc",
) -> DataFrame:
    """Hires per (department name, job name) and quarter; one year, or every year.

    Hires with an unknown department or job drop out (inner joins).  Ids that
    share a name merge.  With ``year=None`` a ``year`` column leads the key.
    """
    t = timed_hires(hires, time_basis, ("department_id", "job_id"))
    keys = ["department_id", "job_id"]
    if year is None:
        t = t.withColumn("year", F.year("at"))
        keys = ["year", *keys]
    by_ids = t.groupBy(*keys).agg(*_quarter_counts(F.col("at"), year)).where(_any_quarter())
    joined = lookup_join(lookup_join(by_ids, _department_lookup(departments), "department_id"), _job_lookup(jobs), "job_id")
    names = ["department", "job"] if year is not None else ["year", "department", "job"]
    return joined.groupBy(*names).agg(*_resum_quarters()).orderBy(*names)


def hires_by_quarter(hires, departments, jobs, year: int = DEFAULT_YEAR, time_basis: str = "utc") -> DataFrame:
    """department, job, Q1..Q4 for one year, sorted by department then job."""
    return quarter_pivot(hires, departments, jobs, year, time_basis)


def hires_by_year_and_quarter(hires, departments, jobs) -> DataFrame:
    """year, department, job, Q1..Q4 for every UTC year with hires."""
    return quarter_pivot(hires, departments, jobs, None)


def hire_counts(
    hires: DataFrame,
    dimension: DataFrame,
    key: str,
    label: str,
    year: int = DEFAULT_YEAR,
    time_basis: str = "utc",
) -> DataFrame:
    """Every dimension row with ``hired``: its hires in the year, zero when none.

    The year test is made before the outer join, so dimension rows without
    hires survive with a count of zero.
    """
    t = timed_hires(hires, time_basis, (key,))
    counts = t.groupBy(F.col(key).alias("id")).agg(F.count_if(F.year("at") == year).alias("hired"))
    dim = dimension.select("id", label)
    return lookup_join(dim, counts, "id", "left").select(
        "id", label, F.coalesce("hired", F.lit(0)).cast("bigint").alias("hired")
    )


def above_average(counts: DataFrame) -> DataFrame:
    """Rows whose ``hired`` is strictly above the mean over all rows, zeros included."""
    mean = counts.select(F.avg("hired")).scalar()
    return counts.where(F.col("hired") > mean)


def departments_above_average(
    hires, departments, year: int = DEFAULT_YEAR, time_basis: str = "utc"
) -> DataFrame:
    """id, department, hired for departments above the all-department mean."""
    counts = hire_counts(hires, departments, "department_id", "department", year, time_basis)
    return above_average(counts).orderBy(F.desc("hired"), "id")


def jobs_above_average(hires, jobs, year: int = DEFAULT_YEAR) -> DataFrame:
    """id, job, hired for jobs above the all-job mean."""
    counts = hire_counts(hires, jobs, "job_id", "job", year)
    return above_average(counts).orderBy(F.desc("hired"), "id")


def department_hire_counts(hires, departments, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every department with its hires in the year and the all-department mean."""
    counts = hire_counts(hires, departments, "department_id", "department", year)
    mean = counts.select(F.avg("hired")).scalar()
    return counts.withColumn("mean_hired", mean.cast("double"))


def above_average_by_year(hires, departments) -> DataFrame:
    """year, id, department, hired: each year's departments above that year's mean.

    The mean of a year is the number of that year's hires whose department
    is stored, divided by the number of departments.  A department with no
    hires can never be above a mean that is at least zero, so only the
    (year, department) pairs that have hires are formed; no year is paired
    with every department.
    """
    t = timed_hires(hires, "utc", ("department_id",), fence=True).withColumn("year", F.year("at"))
    # count(at) is zero only for the group of invalid datetimes; a filter on
    # it stays above the aggregation (one on the year key would be pushed
    # into the scan with a copy of the parse).
    by_year = t.groupBy("year", "department_id").agg(F.count("at").alias("hired")).where(F.col("hired") > 0)
    known = lookup_join(by_year, _department_lookup(departments), "department_id")
    department_count = departments.select(F.count("*")).scalar()
    means = known.groupBy("year").agg(F.try_divide(F.sum("hired"), department_count).alias("mean"))
    listed = known.join(means, "year").where(F.col("hired") > F.col("mean"))
    return listed.select(
        F.col("year").cast("int"), F.col("department_id").alias("id"), "department", F.col("hired").cast("bigint")
    ).orderBy("year", F.desc("hired"), "id")


def hires_by_month(hires, departments) -> DataFrame:
    """department_id, department, year, month, hires for months with hires."""
    t = timed_hires(hires, "utc", ("department_id",))
    by_month = t.groupBy("department_id", F.year("at").alias("year"), F.month("at").alias("month")).agg(
        F.count("at").alias("hires")
    ).where(F.col("hires") > 0)
    return lookup_join(by_month, _department_lookup(departments), "department_id").select(
        "department_id", "department", F.col("year").cast("int"), F.col("month").cast("int"), "hires"
    )


def hires_in_year(hires: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Stored hires whose UTC instant falls in the year, with ``hired_at``."""
    parsed = with_iso_datetime(spread(hires.select(*HIRED_EMPLOYEES.columns)), "datetime", utc="hired_at", fence=True)
    return parsed.where(F.year("hired_at") == year)


def hires_enriched(hires, departments, jobs) -> DataFrame:
    """Each hire with its department and job names and UTC instant (null if invalid)."""
    h = with_iso_datetime(hires.select(*HIRED_EMPLOYEES.columns), "datetime", utc="hired_at")
    joined = lookup_join(lookup_join(h, _department_lookup(departments), "department_id"), _job_lookup(jobs), "job_id")
    return joined.select("id", "name", "datetime", "hired_at", "department_id", "department", "job_id", "job")


# Entry points over a data folder -------------------------------------------------


def _store(spark: SparkSession, folder: str):
    return (
        read_store(spark, folder, HIRED_EMPLOYEES.name),
        read_store(spark, folder, DEPARTMENTS.name),
        read_store(spark, folder, JOBS.name),
    )


def hires_by_quarter_report(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    h, d, j = _store(spark, folder)
    return hires_by_quarter(h, d, j, year)


def hires_by_quarter_local_time_report(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    h, d, j = _store(spark, folder)
    return hires_by_quarter(h, d, j, year, time_basis="local")


def hires_by_year_and_quarter_report(spark: SparkSession, folder: str) -> DataFrame:
    h, d, j = _store(spark, folder)
    return hires_by_year_and_quarter(h, d, j)


def departments_above_average_report(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    h, d, _ = _store(spark, folder)
    return departments_above_average(h, d, year)


def departments_above_average_local_time_report(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    h, d, _ = _store(spark, folder)
    return departments_above_average(h, d, year, time_basis="local")


def jobs_above_average_report(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    h, _, j = _store(spark, folder)
    return jobs_above_average(h, j, year)


def department_hire_counts_report(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    h, d, _ = _store(spark, folder)
    return department_hire_counts(h, d, year)


def above_average_by_year_report(spark: SparkSession, folder: str) -> DataFrame:
    h, d, _ = _store(spark, folder)
    return above_average_by_year(h, d)


def hires_by_month_report(spark: SparkSession, folder: str) -> DataFrame:
    h, d, _ = _store(spark, folder)
    return hires_by_month(h, d)


def hires_in_year_report(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    h, _, _ = _store(spark, folder)
    return hires_in_year(h, year)


def hires_enriched_report(spark: SparkSession, folder: str) -> DataFrame:
    h, d, j = _store(spark, folder)
    return hires_enriched(h, d, j)
