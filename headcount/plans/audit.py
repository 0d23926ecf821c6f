"""Audits of the stored tables and of the reject log.

* orphaned hires whose department or job is gone (a restore of an older
  dimension can leave them behind);
* broken rules in the stored tables: repeated ids, blank text, unreadable
  datetimes, unknown foreign keys;
* the reject log summarised by kind of reason;
* logged hire rejects re-checked against the tables after a migration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headcount.functions.datetimes import with_iso_datetime
from headcount.functions.text import is_blank
from headcount.operators.joins import lookup_join
from headcount.operators.partitioning import spread
from headcount.operators.keys import mark_first_valid
from headcount.operators.validation import hire_rule_reason, with_parsed_hire_fields
from headcount.plans.migration import reason_kind, upserted_dimension
from headcount.schema import DEPARTMENTS, HIRE_FIELDS, HIRED_EMPLOYEES, JOBS
from headcount.session import stage
from headcount.sources.folder import read_lines, read_reject_log, read_requests, read_store


def _flags(table: DataFrame, key: str, flag: str) -> DataFrame:
    return table.select(F.col("id").alias(key)).distinct().withColumn(flag, F.lit(True))


def with_missing_keys(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires with ``missing``: 'department', 'job', 'both' or null."""
    j = lookup_join(hires, _flags(departments, "department_id", "__d"), "department_id", "left")
    j = lookup_join(j, _flags(jobs, "job_id", "__j"), "job_id", "left")
    missing = (
        F.when(F.col("__d").isNull() & F.col("__j").isNull(), F.lit("both"))
        .when(F.col("__d").isNull(), F.lit("department"))
        .when(F.col("__j").isNull(), F.lit("job"))
    )
    return j.withColumn("missing", missing).drop("__d", "__j")


def foreign_key_orphans(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """id, department_id, job_id, missing for hires with an unknown department or job."""
    checked = with_missing_keys(hires.select("id", "department_id", "job_id"), departments, jobs)
    return checked.where(F.col("missing").isNotNull()).select("id", "department_id", "job_id", "missing")


def _rule_rows(df: DataFrame, table: str, rule: str, cond: Column) -> DataFrame:
    return df.where(cond).select(F.lit(table).alias("table_name"), "id", F.lit(rule).alias("rule"))


def _repeated(df: DataFrame, table: str) -> DataFrame:
    return (
        df.groupBy("id").count().where(F.col("count") > 1)
        .select(F.lit(table).alias("table_name"), "id", F.lit("repeated id").alias("rule"))
    )


def integrity_violations(departments: DataFrame, jobs: DataFrame, hires: DataFrame) -> DataFrame:
    """table_name, id, rule: one row per rule a stored id breaks."""
    parts = [
        _repeated(departments, DEPARTMENTS.name),
        _repeated(jobs, JOBS.name),
        _repeated(hires, HIRED_EMPLOYEES.name),
        _rule_rows(departments, DEPARTMENTS.name, "blank text", is_blank(F.col("department"))),
        _rule_rows(jobs, JOBS.name, "blank text", is_blank(F.col("job"))),
    ]
    # One pass over the hires: each row lists the rules it breaks, and only
    # rows that break one are exploded.
    h = with_iso_datetime(spread(hires.select(*HIRED_EMPLOYEES.columns)), "datetime", utc="hired_at")
    h = with_missing_keys(h, departments, jobs)
    broken = F.array_compact(F.array(
        F.when(is_blank(F.col("name")) | is_blank(F.col("datetime")), F.lit("blank text")),
        F.when(~is_blank(F.col("datetime")) & F.col("hired_at").isNull(), F.lit("invalid datetime")),
        F.when(F.col("missing").isin("department", "both"), F.lit("unknown department")),
        F.when(F.col("missing").isin("job", "both"), F.lit("unknown job")),
    ))
    parts.append(h.select(F.lit(HIRED_EMPLOYEES.name).alias("table_name"), "id", F.explode(broken).alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def reject_reason_counts(log: DataFrame) -> DataFrame:
    """table_name, kind, entries, first_at, last_at over every log row."""
    return log.groupBy("table_name", reason_kind(F.col("reason")).alias("kind")).agg(
        F.count("*").alias("entries"), F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at")
    )


def logged_hire_texts(log: DataFrame) -> DataFrame:
    """Hire rejects of the log as the five field texts, each distinct record once.

    A record is a JSON array of field strings (export lines, trailing items
    may be absent) or a JSON object keyed by field name, where a number
    stands for its decimal text.  A record logged several times keeps its
    earliest time.
    """
    hires = log.where(F.col("table_name") == HIRED_EMPLOYEES.name)
    once = hires.groupBy("record").agg(F.min("logged_at").alias("logged_at"))
    parsed = once.withColumn("__v", F.try_parse_json(F.col("record")))
    v = F.col("__v")
    is_array = F.schema_of_variant(v).startswith("ARRAY")
    fields = [
        F.when(is_array, F.try_variant_get(v, f"$[{i}]", "string"))
        .otherwise(F.try_variant_get(v, f"$.{name}", "string"))
        .alias(name)
        for i, name in enumerate(HIRE_FIELDS)
    ]
    return parsed.select("record", "logged_at", *fields)


def reprocess_rejected_hires(
    log: DataFrame, departments: DataFrame, jobs: DataFrame, hires: DataFrame
) -> DataFrame:
    """Logged hire records that would now load, typed like the hire table.

    Records apply in logged_at order (ties by record text): the load's rules
    against the given departments and jobs, then ``id already exists`` for
    stored ids and ids accepted from an earlier record.
    """
    texts = logged_hire_texts(log)
    ruled = hire_rule_reason(with_parsed_hire_fields(texts), departments, jobs)
    valid = mark_first_valid(ruled.where(F.col("reason").isNull()), "id_value", ["logged_at", "record"], hires)
    return valid.where("accepted").select(
        F.col("id_value").alias("id"), "name", "datetime",
        F.col("department_id_value").alias("department_id"), F.col("job_id_value").alias("job_id"),
    )


def datetime_shapes(hires: DataFrame) -> DataFrame:
    """shape, valid, hires, example: stored datetime texts grouped by their shape.

    The shape is the text with every ASCII digit replaced by ``9`` (so
    ``2021-07-27T16:02:08Z`` becomes ``9999-99-99T99:99:99Z``).  Stored
    times keep the form they were accepted in, so this shows which forms a
    consumer of the table must read, and how many of each parse.
    """
    h = with_iso_datetime(spread(hires.select("datetime")), "datetime", utc="at")
    shaped = h.select(
        F.translate("datetime", "0123456789", "9999999999").alias("shape"),
        F.col("at").isNotNull().alias("valid"),
        "datetime",
    )
    return shaped.groupBy("shape", "valid").agg(F.count("*").alias("hires"), F.min("datetime").alias("example"))


def repeated_rejects(log: DataFrame) -> DataFrame:
    """table_name, record, reason, entries, first_at, last_at for rejects logged more than once."""
    return (
        log.groupBy("table_name", "record", "reason")
        .agg(F.count("*").alias("entries"), F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"))
        .where(F.col("entries") > 1)
    )


def late_requests(requests: DataFrame, ranges: int | None = None) -> DataFrame:
    """request_id, target, received_at, latest_before for requests stamped earlier
    than some request sent before them (a smaller request_id).

    ``latest_before`` is the running maximum of ``received_at`` over all
    earlier requests.  It is computed as a distributed prefix scan rather
    than one window over the whole table: requests are range-partitioned by
    request_id (balanced by sampling), each range's maximum is taken, the
    maxima are prefixed over the ranges (one row per range), and the running
    maximum inside each range is a window over that range alone.
    """
    distinct = requests.groupBy("request_id").agg(
        F.first("target").alias("target"), F.min("received_at").alias("received_at")
    )
    n = ranges or int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stage(distinct.repartitionByRange(n, "request_id").withColumn("range_no", F.spark_partition_id()), "request-ranges")
    maxima = ranged.groupBy("range_no").agg(F.min("request_id").alias("first_id"), F.max("received_at").alias("range_max"))
    earlier_ranges = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    prefix = maxima.select("range_no", F.max("range_max").over(earlier_ranges).alias("before_range"))
    earlier_in_range = Window.partitionBy("range_no").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("in_range", F.max("received_at").over(earlier_in_range))
    joined = scanned.join(F.broadcast(prefix), "range_no")
    latest = F.greatest("in_range", "before_range")
    return joined.select("request_id", "target", "received_at", latest.alias("latest_before")).where(
        F.col("received_at") < F.col("latest_before")
    )


# Entry points over a data folder -------------------------------------------------


def foreign_key_orphans_query(spark: SparkSession, folder: str) -> DataFrame:
    return foreign_key_orphans(*(read_store(spark, folder, t) for t in (HIRED_EMPLOYEES.name, DEPARTMENTS.name, JOBS.name)))


def store_integrity_check_query(spark: SparkSession, folder: str) -> DataFrame:
    return integrity_violations(*(read_store(spark, folder, t) for t in (DEPARTMENTS.name, JOBS.name, HIRED_EMPLOYEES.name)))


def reject_reason_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return reject_reason_counts(read_reject_log(spark, folder))


def reprocess_rejected_hires_query(spark: SparkSession, folder: str) -> DataFrame:
    depts = upserted_dimension(read_lines(spark, folder, DEPARTMENTS.name).select("line_no", "line"),
                               read_store(spark, folder, DEPARTMENTS.name), DEPARTMENTS.name)
    jobs = upserted_dimension(read_lines(spark, folder, JOBS.name).select("line_no", "line"),
                              read_store(spark, folder, JOBS.name), JOBS.name)
    return reprocess_rejected_hires(read_reject_log(spark, folder), depts, jobs, read_store(spark, folder, HIRED_EMPLOYEES.name))


def hire_datetime_shapes_query(spark: SparkSession, folder: str) -> DataFrame:
    return datetime_shapes(read_store(spark, folder, HIRED_EMPLOYEES.name))


def reject_log_repeats_query(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_rejects(read_reject_log(spark, folder))


def late_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    return late_requests(read_requests(spark, folder))
