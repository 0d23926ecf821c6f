"""Historical migration: export lines checked, loaded and logged.

Dimension exports (departments, jobs) upsert by id, the last valid line of
an id winning.  Hire exports append: each line gets the first failing rule
of ``operators.validation``, then ``id already exists`` when its id is
stored or was taken by an earlier valid line (in file, line order).  Every
rejected line goes to the reject log with its reason.

Verdicts are computed once and staged before anything is written, so the
appended rows and the logged rejects come from the same, fixed result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from headcount.functions.columns import evaluate_once
from headcount.functions.datetimes import with_iso_datetime
from headcount.functions.numbers import parse_integer_text
from headcount.operators.keys import ID_EXISTS, last_per_key, reject_taken_ids, stored_key_flags, upsert
from headcount.operators.validation import (
    dimension_line_reason,
    hire_rule_reason,
    missing_field,
    with_parsed_hire_fields,
)
from headcount.plans.reports import departments_above_average, hires_by_quarter
from headcount.schema import DEPARTMENTS, HIRE_FIELDS, HIRED_EMPLOYEES, JOBS
from headcount.session import stage, work_folder
from headcount.sources.folder import STORE_DATASETS, dataset_path, read_dataset, read_lines, read_store
from headcount.sources.lines import read_export_records, split_dimension_lines, split_hire_lines, whole_records
from headcount.sources.warehouse import Warehouse

LINE_ORDER = ["file_name", "line_no", "line_tag"]
# What a line's verdict needs, and what storing or logging the line needs besides.
VERDICT = [*LINE_ORDER, "id_value", "reason"]
LOADED = [*VERDICT, "line", "name", "datetime", "department_id_value", "job_id_value"]
DIMENSIONS = {DEPARTMENTS.name: DEPARTMENTS, JOBS.name: JOBS}


# Reason kinds ---------------------------------------------------------------------


def reason_kind(reason: Column) -> Column:
    """The reason without its value: ``department_id N does not exist`` becomes
    ``department_id does not exist``; ``text: value`` becomes ``text``."""
    return (
        F.when(reason.rlike("\\Adepartment_id -?[0-9]+ does not exist\\z"), F.lit("department_id does not exist"))
        .when(reason.rlike("\\Ajob_id -?[0-9]+ does not exist\\z"), F.lit("job_id does not exist"))
        .when(reason.contains(": "), F.substring_index(reason, ": ", 1))
        .otherwise(reason)
    )


# Hire lines -----------------------------------------------------------------------


def parsed_hire_lines(lines: DataFrame) -> DataFrame:
    """Hire lines split and parsed, each with a ``line_tag`` that tells exact copies apart.

    The tag comes from the scan (partition index and position), so it is
    the same when a lost partition is recomputed from the same files.
    """
    tagged = lines.select("file_name", "line_no", "line").withColumn("line_tag", F.monotonically_increasing_id())
    return with_parsed_hire_fields(split_hire_lines(tagged))


def ruled_hire_lines(lines: DataFrame, departments: DataFrame, jobs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of the hire lines, ``reason`` from every rule but the duplicate-id rule, staged."""
    return stage(hire_rule_reason(parsed_hire_lines(lines), departments, jobs, fence=False).select(*columns), "hire-lines")


def hire_verdicts(
    lines: DataFrame, departments: DataFrame, jobs: DataFrame, hires: DataFrame,
    order: list[str] = LINE_ORDER, columns: list[str] = LOADED,
) -> DataFrame:
    """Every hire line with its final ``reason`` (null when the line is accepted).

    Of the valid lines of one id, the first in ``order`` is accepted unless
    the id is stored; the others get ``id already exists``.  ``columns`` are
    those to keep, ``VERDICT`` at least.
    """
    ruled = ruled_hire_lines(lines, departments, jobs, columns)
    return reject_taken_ids(ruled, "id_value", order, ["line_tag"], hires)


def accepted_hires(verdicts: DataFrame) -> DataFrame:
    """Accepted lines as hire rows: integers parsed, name and datetime as read."""
    return verdicts.where(F.col("reason").isNull()).select(
        F.col("id_value").alias("id"),
        "name",
        "datetime",
        F.col("department_id_value").alias("department_id"),
        F.col("job_id_value").alias("job_id"),
    )


def hire_rejects(verdicts: DataFrame) -> DataFrame:
    """Reject-log entries for rejected hire lines: the line text (without a leading
    byte-order mark) and its reason."""
    record = F.regexp_replace("line", "\\A\\x{FEFF}", "")
    return verdicts.where(F.col("reason").isNotNull()).select(
        F.lit(HIRED_EMPLOYEES.name).alias("table_name"), record.alias("record"), "reason"
    )


def duplicate_ids(lines: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Valid lines whose id occurs on two or more valid lines, with ``wins`` for the first."""
    ruled = ruled_hire_lines(lines, departments, jobs, VERDICT)
    valid = ruled.where(F.col("reason").isNull())
    firsts = valid.groupBy("id_value").agg(
        F.min(F.struct(*LINE_ORDER)).alias("__first"), F.count("*").alias("__n")
    ).where(F.col("__n") >= 2)
    joined = valid.join(firsts, "id_value")
    return joined.select(
        F.col("id_value").alias("id"), "file_name", "line_no", (F.struct(*LINE_ORDER) == F.col("__first")).alias("wins")
    )


def dropped_for_taken_id(verdicts: DataFrame, hires: DataFrame) -> DataFrame:
    """file_name, line_no, id, holder, differs for each line rejected because its id is taken.

    ``holder`` says whether a stored hire or another export line has the id,
    and ``differs`` lists the fields in which the two are not the same hire.
    """
    fields = {"name": "name", "datetime": "hired_at", "department_id": "department_id_value", "job_id": "job_id_value"}
    hire = F.struct(*[F.col(c).alias(f) for f, c in fields.items()])
    decided = stage(
        verdicts.where(F.col("reason").isNull() | (F.col("reason") == ID_EXISTS))
        .select("file_name", "line_no", F.col("id_value").alias("id"), hire.alias("hire"), F.col("reason").isNull().alias("accepted")),
        "taken-ids",
    )
    dropped = decided.where(~F.col("accepted"))
    stored = with_iso_datetime(hires, "datetime", utc="hired_at").select(
        "id", F.struct("name", F.col("hired_at").alias("datetime"), "department_id", "job_id").alias("held"), F.lit("stored").alias("holder")
    )
    # An accepted line never has a stored id, so each id has one kind of holder.
    exported = decided.where("accepted").select("id", F.col("hire").alias("held"), F.lit("export").alias("holder"))
    holders = stored.unionByName(exported).groupBy("id").agg(F.min("held").alias("held"), F.first("holder").alias("holder"))
    differs = F.array_compact(F.array(*[F.when(~F.col("hire")[f].eqNullSafe(F.col("held")[f]), F.lit(f)) for f in fields]))
    return dropped.join(holders, "id").select("file_name", "line_no", "id", "holder", differs.alias("differs"))


def late_lines(lines: DataFrame, days: int = 90, around: int = 50, block: int = 10_000) -> DataFrame:
    """Lines hired more than ``days`` days before the median of the lines around them.

    The lines around a line are those of its file at most ``around`` line
    numbers away that have a valid datetime.  Files are cut into blocks of
    line numbers, and the lines near an edge also go to the next block, so a
    large file is spread over many tasks.  Repeated rows count once.
    """
    read = split_hire_lines(lines.select("file_name", "line_no", "line")).select("file_name", "line_no", "line", "datetime")
    timed = with_iso_datetime(read, "datetime", utc="utc", fence=True).drop("datetime").where(F.col("utc").isNotNull())
    blocks = F.array_distinct(F.array(*[F.floor((F.col("line_no") + d) / block) for d in (-around, 0, around)]))
    dealt = timed.withColumn("block", F.explode(blocks)).repartition("file_name", "block")
    near = Window.partitionBy("file_name", "block").orderBy("line_no").rangeBetween(-around, around)
    times = F.sort_array(F.collect_list("utc").over(near))
    middle = F.get(times, F.floor((F.size(times) - 1) / 2).cast("int"))
    placed = dealt.dropDuplicates(["file_name", "block", "line_no", "line"]).withColumn("around", middle)
    late = F.timestamp_diff("MICROSECOND", F.col("utc"), F.col("around"))
    day = 86_400_000_000
    return placed.where((F.col("block") == F.floor(F.col("line_no") / block)) & (late > days * day)).select(
        "file_name", "line_no", "line", "utc", "around", F.floor(late / day).cast("bigint").alias("late_days")
    )


def counts_by_file(verdicts: DataFrame) -> DataFrame:
    """file_name, lines, accepted, rejected."""
    return verdicts.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def reject_summary(verdicts: DataFrame) -> DataFrame:
    """kind, lines, share: accepted lines and rejects per kind of reason."""
    kind = F.coalesce(reason_kind(F.col("reason")), F.lit("accepted"))
    by_kind = verdicts.groupBy(kind.alias("kind")).agg(F.count("*").alias("lines"))
    # One row per kind of reason (a dozen), so the total is taken over the
    # aggregated rows instead of a second pass over every line.
    total = F.sum("lines").over(Window.partitionBy())
    return by_kind.withColumn("share", (F.col("lines") / total).cast("double"))


# Dimension lines ------------------------------------------------------------------


def dimension_verdicts(lines: DataFrame, table: str) -> DataFrame:
    """line_no, line (without byte-order mark), id, label, id_value, reason."""
    return dimension_line_reason(split_dimension_lines(lines), DIMENSIONS[table].label)


def dimension_winners(verdicts: DataFrame, table: str) -> DataFrame:
    """One row per id of the valid lines: the label of its last valid line."""
    label = DIMENSIONS[table].label
    valid = verdicts.where(F.col("reason").isNull()).select(F.col("id_value").alias("id"), "line_no", "label")
    return last_per_key(valid, "id", "line_no", ["label"]).select("id", F.col("label").alias(label))


def upserted_dimension(lines: DataFrame, stored: DataFrame, table: str) -> DataFrame:
    """The dimension table after upserting the export's valid lines."""
    return upsert(stored.select(*DIMENSIONS[table].columns), dimension_winners(dimension_verdicts(lines, table), table))


def upsert_changes(lines: DataFrame, stored: DataFrame, table: str) -> DataFrame:
    """source, id, change, old_label, new_label for every id of the export's valid lines."""
    label = DIMENSIONS[table].label
    winners = dimension_winners(dimension_verdicts(lines, table), table).withColumnRenamed(label, "new_label")
    old = stored.select("id", F.col(label).alias("old_label"), F.lit(True).alias("__stored"))
    joined = winners.join(old, "id", "left")
    change = (
        F.when(F.col("__stored").isNull(), F.lit("inserted"))
        .when(F.col("old_label") == F.col("new_label"), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return joined.select(F.lit(table).alias("source"), "id", change.alias("change"), "old_label", "new_label")


def dimension_rejects(verdicts: DataFrame, table: str) -> DataFrame:
    return verdicts.where(F.col("reason").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col("line").alias("record"), "reason"
    )


# Loads that write ----------------------------------------------------------------


def load_dimension(wh: Warehouse, lines: DataFrame, table: str) -> dict:
    """Upsert the export's valid lines into the table and log the rejected lines."""
    verdicts = dimension_verdicts(lines, table)
    # The line counts are gathered while the table is written, not by a job of their own.
    seen = Observation(f"{table}-lines")
    observed = verdicts.observe(
        seen, F.count_if(F.col("reason").isNull()).alias("loaded"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
    )
    result = upsert(wh.read(table), dimension_winners(observed, table))
    with wh.transaction() as tx:
        tx.replace(table, result)
        tx.log_rejects(dimension_rejects(verdicts, table))
    counts = seen.get
    return {"table_name": table, "loaded": counts["loaded"], "rejected": counts["rejected"]}


def load_hires(wh: Warehouse, lines: DataFrame, order: list[str] = LINE_ORDER) -> dict:
    """Append the valid new hires of the export lines and log every rejected line.

    Foreign keys are checked against the warehouse's departments and jobs as
    they stand now.  Loading the same lines again appends nothing.
    """
    verdicts = hire_verdicts(lines, wh.read(DEPARTMENTS.name), wh.read(JOBS.name), wh.read(HIRED_EMPLOYEES.name), order)
    # Row counts are gathered while the rows are written, not by jobs of their own.
    loaded, rejected = Observation("hires-loaded"), Observation("hires-rejected")
    with wh.transaction() as tx:
        tx.append(HIRED_EMPLOYEES.name, accepted_hires(verdicts).observe(loaded, F.count(F.lit(1)).alias("n")))
        tx.log_rejects(hire_rejects(verdicts).observe(rejected, F.count(F.lit(1)).alias("n")))
    return {
        "table_name": HIRED_EMPLOYEES.name, "loaded": loaded.get["n"], "rejected": rejected.get["n"], "verdicts": verdicts,
    }


def load_wrapped_hires(wh: Warehouse, lines: DataFrame) -> dict:
    """``load_hires`` for files whose quoted fields may run over several lines (pos, file_name, line)."""
    records = whole_records(lines).select("file_name", F.struct("pos", "part").alias("line_no"), F.col("record").alias("line"))
    return load_hires(wh, records, ["line_no", "line_tag"])


def run_migration(wh: Warehouse, dept_lines: DataFrame, job_lines: DataFrame, hire_lines: DataFrame) -> DataFrame:
    """Departments, then jobs, then hires against the freshly loaded dimensions.

    Returns table_name, loaded, rejected for the three exports.
    """
    summary = [
        load_dimension(wh, dept_lines, DEPARTMENTS.name),
        load_dimension(wh, job_lines, JOBS.name),
        load_hires(wh, hire_lines),
    ]
    return _summary(wh.spark, summary)


class FolderLoad(NamedTuple):
    """What a load from raw files did."""

    records: DataFrame  # file_name, record_no, line_no, reason (null when accepted)
    summary: DataFrame  # table_name, loaded, rejected


def load_export_folder(wh: Warehouse, folder: str, departments: str = "departments.csv", jobs: str = "jobs.csv", hires: str = "hired_employees*.csv") -> FolderLoad:
    """The historical load straight from a folder of raw CSV files, whose quoted fields may hold line breaks.

    Departments and jobs go first, then all hire files in order of their names.
    """
    told, summary = [], []
    for table, name in ((DEPARTMENTS.name, departments), (JOBS.name, jobs)):
        records = stage(read_export_records(wh.spark, f"{folder}/{name}"), "export-records")
        lines = records.select(F.col("record_no").alias("line_no"), "line")
        summary.append(load_dimension(wh, lines, table))
        reasons = dimension_verdicts(lines, table).select(F.col("line_no").alias("record_no"), "reason")
        told.append(records.join(reasons, "record_no").select("file_name", "record_no", "line_no", "reason"))
    records = read_export_records(wh.spark, f"{folder}/{hires}")
    loaded = load_hires(wh, records.select("file_name", F.struct("record_no", "line_no").alias("line_no"), "line"))
    told.append(loaded["verdicts"].select("file_name", "line_no.record_no", "line_no.line_no", "reason"))
    return FolderLoad(told[0].unionByName(told[1]).unionByName(told[2]), _summary(wh.spark, [*summary, loaded]))


def _summary(spark: SparkSession, loads: list[dict]) -> DataFrame:
    return spark.createDataFrame([(s["table_name"], s["loaded"], s["rejected"]) for s in loads], "table_name string, loaded bigint, rejected bigint")


class HiringReports(NamedTuple):
    """Both yearly reports over freshly loaded exports, with what was loaded."""

    hires_by_quarter: DataFrame
    departments_above_average: DataFrame
    summary: DataFrame  # table_name, loaded, rejected
    warehouse: Warehouse  # the loaded tables and the reject log


def hiring_reports_from_exports(dept_lines: DataFrame, job_lines: DataFrame, hire_lines: DataFrame, year: int = 2021) -> HiringReports:
    """Load the exports once into tables that start empty, and report on them."""
    spark = hire_lines.sparkSession
    wh = Warehouse(spark, work_folder(spark, "warehouse"), fresh=True)
    summary = run_migration(wh, dept_lines, job_lines, hire_lines)
    hires, departments, jobs = (wh.read(t.name) for t in (HIRED_EMPLOYEES, DEPARTMENTS, JOBS))
    return HiringReports(hires_by_quarter(hires, departments, jobs, year), departments_above_average(hires, departments, year), summary, wh)


def seeded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """A new warehouse in the shared folder whose tables are the folder's stored tables.

    The stored tables are registered in place, not copied.
    """
    wh = Warehouse(spark, work_folder(spark, "warehouse"), fresh=True)
    wh.register({table: dataset_path(folder, dataset) for table, dataset in STORE_DATASETS.items()})
    return wh


# Entry points over a data folder -------------------------------------------------


def _dims(spark: SparkSession, folder: str):
    return read_store(spark, folder, DEPARTMENTS.name), read_store(spark, folder, JOBS.name)


def hire_line_split_query(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_lines(spark, folder, HIRED_EMPLOYEES.name)
    return split_hire_lines(lines.select("file_name", "line_no", "line")).select("file_name", "line_no", *HIRE_FIELDS)


def required_field_check_query(spark: SparkSession, folder: str) -> DataFrame:
    split = hire_line_split_query(spark, folder)
    return split.select("file_name", "line_no", missing_field(HIRE_FIELDS).alias("missing"))


def integer_text_parse_query(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parsed_hire_lines(read_lines(spark, folder, HIRED_EMPLOYEES.name))
    return parsed.select("file_name", "line_no", "id_value", "department_id_value", "job_id_value")


def iso_datetime_parse_query(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parsed_hire_lines(read_lines(spark, folder, HIRED_EMPLOYEES.name))
    return parsed.select("file_name", "line_no", F.col("hired_at").alias("utc"))


def existing_id_check_query(spark: SparkSession, folder: str) -> DataFrame:
    split = hire_line_split_query(spark, folder).select("file_name", "line_no", "id")
    ids = evaluate_once(split, {"id_value": parse_integer_text(F.col("id"))}).where(F.col("id_value").isNotNull())
    ids = ids.select("file_name", "line_no", F.col("id_value").alias("id"))
    stored = stored_key_flags(read_store(spark, folder, HIRED_EMPLOYEES.name), "id", "stored")
    return ids.join(stored, "id", "left").select(
        "file_name", "line_no", "id", F.coalesce(F.col("stored"), F.lit(False)).alias("stored")
    )


def _verdicts(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    d, j = _dims(spark, folder)
    hires = read_store(spark, folder, HIRED_EMPLOYEES.name)
    return hire_verdicts(read_lines(spark, folder, HIRED_EMPLOYEES.name), d, j, hires, columns=[*VERDICT, *more])


def hire_line_verdicts_query(spark: SparkSession, folder: str) -> DataFrame:
    return _verdicts(spark, folder).select("file_name", "line_no", "reason")


def load_counts_by_file_query(spark: SparkSession, folder: str) -> DataFrame:
    return counts_by_file(_verdicts(spark, folder))


def hire_reject_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return reject_summary(_verdicts(spark, folder))


def duplicate_ids_in_load_query(spark: SparkSession, folder: str) -> DataFrame:
    d, j = _dims(spark, folder)
    return duplicate_ids(read_lines(spark, folder, HIRED_EMPLOYEES.name), d, j)


def dimension_line_split_query(spark: SparkSession, folder: str) -> DataFrame:
    parts = []
    for table in (DEPARTMENTS.name, JOBS.name):
        split = split_dimension_lines(read_lines(spark, folder, table).select("line_no", "line"))
        parts.append(split.select(F.lit(table).alias("source"), "line_no", "id", "label"))
    return parts[0].unionByName(parts[1])


def dimension_line_check_query(spark: SparkSession, folder: str) -> DataFrame:
    parts = []
    for table in (DEPARTMENTS.name, JOBS.name):
        v = dimension_verdicts(read_lines(spark, folder, table).select("line_no", "line"), table)
        parts.append(v.select(F.lit(table).alias("source"), "line_no", "reason"))
    return parts[0].unionByName(parts[1])


def dimension_upsert_changes_query(spark: SparkSession, folder: str) -> DataFrame:
    parts = [
        upsert_changes(read_lines(spark, folder, t).select("line_no", "line"), read_store(spark, folder, t), t)
        for t in (DEPARTMENTS.name, JOBS.name)
    ]
    return parts[0].unionByName(parts[1])


def load_departments_csv_query(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder)
    load_dimension(wh, read_lines(spark, folder, DEPARTMENTS.name).select("line_no", "line"), DEPARTMENTS.name)
    return wh.read(DEPARTMENTS.name)


def load_jobs_csv_query(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder)
    load_dimension(wh, read_lines(spark, folder, JOBS.name).select("line_no", "line"), JOBS.name)
    return wh.read(JOBS.name)


def load_hires_csv_query(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder)
    result = load_hires(wh, read_lines(spark, folder, HIRED_EMPLOYEES.name))
    return accepted_hires(result["verdicts"])


def load_wrapped_hires_query(spark: SparkSession, folder: str) -> DataFrame:
    result = load_wrapped_hires(seeded_warehouse(spark, folder), read_dataset(spark, folder, "wrapped_hire_lines"))
    return accepted_hires(result["verdicts"])


def hires_dropped_for_taken_id_query(spark: SparkSession, folder: str) -> DataFrame:
    return dropped_for_taken_id(_verdicts(spark, folder, "name", "hired_at", "department_id_value", "job_id_value"), read_store(spark, folder, HIRED_EMPLOYEES.name))


def late_hire_lines_query(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    return late_lines(read_lines(spark, folder, HIRED_EMPLOYEES.name), days)


def migrate_folder(wh: Warehouse, folder: str) -> DataFrame:
    """``run_migration`` over the raw lines of a data folder."""
    return run_migration(
        wh,
        read_lines(wh.spark, folder, DEPARTMENTS.name).select("line_no", "line"),
        read_lines(wh.spark, folder, JOBS.name).select("line_no", "line"),
        read_lines(wh.spark, folder, HIRED_EMPLOYEES.name),
    )


def historical_migration_query(spark: SparkSession, folder: str) -> DataFrame:
    return migrate_folder(seeded_warehouse(spark, folder), folder)


def reject_log_entries_query(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder)
    migrate_folder(wh, folder)
    return wh.reject_log().select("table_name", "record", "reason")


def hiring_report_from_exports_query(spark: SparkSession, folder: str, year: int = 2021) -> DataFrame:
    """Hires by quarter from the export files alone."""
    lines = [read_lines(spark, folder, t.name) for t in (DEPARTMENTS, JOBS, HIRED_EMPLOYEES)]
    return hiring_reports_from_exports(*lines, year).hires_by_quarter
