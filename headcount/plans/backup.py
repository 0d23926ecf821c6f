"""Back up stored tables to Avro and restore them.

Restore checks the whole snapshot before the table changes: a null in any
column or a repeated id fails it and leaves the table as it was.  Foreign
keys are not checked, so a restored dimension may orphan hires (see
``plans.audit.foreign_key_orphans``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from headcount.plans.ingest import QUARTER_COUNTS, RECEIPTS, REJECT_COUNTS, all_receipts, decide_requests, inserted_rows, quarter_counts, reject_counts_of, reject_entries
from headcount.plans.migration import migrate_folder, seeded_warehouse
from headcount.schema import DEPARTMENTS, HIRED_EMPLOYEES, JOBS, spec
from headcount.session import stage, work_folder
from headcount.sources.folder import read_requests
from headcount.sources.snapshots import read_snapshot, snapshot_store, write_snapshot
from headcount.sources.warehouse import Transaction, Warehouse

TABLE_ORDER = [DEPARTMENTS.name, JOBS.name, HIRED_EMPLOYEES.name]


class SnapshotRefused(ValueError):
    """A snapshot that would break the table's keys."""


def backup_tables(wh: Warehouse, snapshots: Warehouse, tables: list[str] | None = None,
                  integer_type: str = "int") -> DataFrame:
    """Snapshot each table; returns table_name, rows.  Unknown names fail before any write."""
    tables = tables or TABLE_ORDER
    for t in tables:
        spec(t)
    rows = [(t, write_snapshot(snapshots, t, wh.read(t), integer_type)) for t in tables]
    return wh.spark.createDataFrame(rows, "table_name string, rows bigint")


def refuse_broken(rows: DataFrame, table: str) -> None:
    """Raise ``SnapshotRefused`` for rows that hold a null or repeat an id."""
    nulls = F.count_if(F.greatest(*[F.col(c).isNull() for c in rows.columns]))
    if rows.agg(nulls).first()[0]:
        raise SnapshotRefused(f"snapshot of {table} holds null values")
    if not rows.groupBy("id").count().where(F.col("count") > 1).isEmpty():
        raise SnapshotRefused(f"snapshot of {table} repeats an id")


def checked_snapshot(wh: Warehouse, snapshots: Warehouse, table: str, path: str | None = None) -> tuple[str, int]:
    """A new, uncommitted folder of ``table`` holding its snapshot, and the row count.

    Nulls and rows are counted while the folder is written; the ids are then
    checked for repeats.
    """
    s = spec(table)
    data = read_snapshot(snapshots, table, path)
    seen = Observation(f"restore_{table}")
    nulls = sum(F.col(c).isNull().cast("int") for c in s.columns)
    observed = data.observe(seen, F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("nulls"))
    folder = wh.write_folder(table, observed)
    stats = seen.get
    if stats["nulls"]:
        raise SnapshotRefused(f"snapshot of {table} holds null values")
    written = wh.spark.read.parquet(folder)
    if not written.groupBy("id").count().where(F.col("count") > 1).isEmpty():
        raise SnapshotRefused(f"snapshot of {table} repeats an id")
    return folder, stats["rows"]


def restore_table(wh: Warehouse, snapshots: Warehouse, table: str, path: str | None = None) -> int:
    """Replace ``table`` with its snapshot and return the restored row count.

    Only a clean snapshot is committed, so a refused one changes nothing.
    """
    folder, rows = checked_snapshot(wh, snapshots, table, path)
    with wh.transaction() as tx:
        tx.replace_with_folder(table, folder)
    return rows


def preview_restore(wh: Warehouse, snapshots: Warehouse) -> DataFrame:
    """table_name, id, change, orphans for every row that restoring all snapshots would touch; nothing is changed.

    ``removed`` rows are only in the table, ``returned`` ones only in the
    snapshot, and ``changed`` ones differ.  ``orphans`` counts the present
    hires that name a department or job to be removed.  A snapshot that a
    restore would refuse is refused here too.
    """
    changes = []
    for table in TABLE_ORDER:
        columns = spec(table).columns
        then = read_snapshot(snapshots, table).select(*columns)
        refuse_broken(then, table)
        row = F.struct(*columns[1:])
        both = wh.read(table).select("id", row.alias("now")).join(then.select("id", row.alias("then")), "id", "full")
        change = F.when(F.col("then").isNull(), "removed").when(F.col("now").isNull(), "returned").when(F.col("now") != F.col("then"), "changed")
        found = both.select(F.lit(table).alias("table_name"), "id", change.alias("change")).filter("change is not null")
        if table == HIRED_EMPLOYEES.name:
            changes.append(found.withColumn("orphans", F.lit(0).cast("long")))
        else:
            named = wh.read(HIRED_EMPLOYEES.name).groupBy(F.col("department_id" if table == DEPARTMENTS.name else "job_id").alias("id")).agg(F.count("*").alias("hires"))
            orphans = F.when(F.col("change") == "removed", F.coalesce("hires", F.lit(0))).otherwise(0).cast("long")
            changes.append(found.join(named, "id", "left").select("table_name", "id", "change", orphans.alias("orphans")))
    return changes[0].unionByName(changes[1]).unionByName(changes[2])


def restore_to_moment(wh: Warehouse, snapshots: Warehouse, requests: DataFrame, moment: str) -> None:
    """Replace all three tables by their snapshots with the requests received until ``moment`` applied.

    ``moment`` is an ISO-8601 time with its offset.  Receipts and kept counts
    go back with the tables: a request from after the moment is unknown
    again and can be sent once more.  Every snapshot is checked first, and all
    changes are one transaction, so a failure leaves the store as it was.
    """
    folders = {t: checked_snapshot(wh, snapshots, t)[0] for t in TABLE_ORDER}
    restored = {t: wh.spark.read.parquet(path) for t, path in folders.items()}
    until = requests.where(F.col("received_at") <= F.lit(moment).cast("timestamp"))

    def restore(tx: Transaction) -> None:
        tx.depends |= {*TABLE_ORDER, RECEIPTS}
        decided = decide_requests(until, *restored.values(), cross_target=True)
        rows = inserted_rows(decided)
        for table, path in folders.items():
            tx.replace_with_folder(table, path)
            if table in rows:
                tx.append(table, rows[table])
        tx.log_rejects(reject_entries(decided))
        others = wh.read(RECEIPTS).join(requests.select("request_id").distinct(), "request_id", "left_anti")
        answers = stage(others.unionByName(all_receipts(decided)), "receipts")
        tx.replace(RECEIPTS, answers)
        if wh.exists(REJECT_COUNTS):
            tx.replace(REJECT_COUNTS, reject_counts_of(answers))
        if wh.exists(QUARTER_COUNTS):
            hires = restored[HIRED_EMPLOYEES.name]
            tx.replace(QUARTER_COUNTS, quarter_counts(hires.unionByName(rows[HIRED_EMPLOYEES.name]) if HIRED_EMPLOYEES.name in rows else hires))

    wh.run(restore)


# Entry points over a data folder -------------------------------------------------


def backup_table_avro_query(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder)
    snapshots = snapshot_store(spark, work_folder(spark, "snapshots"), fresh=True)
    return backup_tables(wh, snapshots)


def restore_table_avro_query(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the three tables, change each, restore each; return the restored hire table."""
    wh = seeded_warehouse(spark, folder)
    snapshots = snapshot_store(spark, work_folder(spark, "snapshots"), fresh=True)
    backup_tables(wh, snapshots)
    for t in TABLE_ORDER:
        wh.empty(t)
        restore_table(wh, snapshots, t)
    return wh.read(HIRED_EMPLOYEES.name)


def restore_to_moment_query(spark: SparkSession, folder: str, moment: str = "2021-12-31T23:59:59.999999Z") -> DataFrame:
    """The hire table as it stood at ``moment``, from snapshots and the requests received since."""
    wh = seeded_warehouse(spark, folder)
    snapshots = snapshot_store(spark, work_folder(spark, "snapshots"), fresh=True)
    backup_tables(wh, snapshots)
    restore_to_moment(wh, snapshots, read_requests(spark, folder), moment)
    return wh.read(HIRED_EMPLOYEES.name)


def restore_preview_query(spark: SparkSession, folder: str) -> DataFrame:
    """What restoring the snapshots made before the historical migration would undo."""
    wh = seeded_warehouse(spark, folder)
    snapshots = snapshot_store(spark, work_folder(spark, "snapshots"), fresh=True)
    backup_tables(wh, snapshots)
    migrate_folder(wh, folder)
    return preview_restore(wh, snapshots)
