"""Continuous ingest of JSON requests and of hire export lines.

Both read their input as a file stream and apply each micro-batch with
``foreachBatch`` to the warehouse, using the batch logic of
``plans.ingest`` and ``plans.migration``:

* all writes of a micro-batch (rows, reject log, receipts, counts) commit
  as one warehouse transaction whose id names the stream's checkpoint and
  the micro-batch, so several streams can feed one store; a
  micro-batch replayed after a failure or restart finds its transaction
  committed and is skipped, or finds it absent and is applied in full, so
  nothing is lost or applied twice;
* requests already answered by an earlier micro-batch (a redelivery) are
  dropped before deciding;
* the stream's own progress (offsets) lives in its checkpoint folder.

Lines count in (file_name, line_no) order whatever order their files arrive
in: ``LineBatches`` corrects what it loaded earlier.  ``LateRequestBatches`` does
the same for requests, in request_id order.  ``RequestBatches`` keeps its
answers: it applies that order within a micro-batch only, after everything
that earlier ones applied.

Besides the tables, each micro-batch adds its rejected-record counts per
target and kind, and its accepted hires per (department id, job id, year,
quarter), so the reject counts and the quarter report stay current without
rescanning the hire table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headcount.plans.ingest import QUARTER_COUNTS, RECEIPTS, REJECT_COUNTS, apply_requests, hire_rows, quarter_counts, reject_counts
from headcount.plans.migration import seeded_warehouse
from headcount.plans.reports import QUARTERS
from headcount.plans.settlement import ACCEPTED_LINES, CLAIMS, corrected_answers, hires_from_lines, settle, settle_lines
from headcount.operators.joins import lookup_join
from headcount.schema import DEPARTMENTS, HIRED_EMPLOYEES, JOBS, TABLES
from headcount.session import work_folder
from headcount.sources.folder import dataset_pattern, schema_of
from headcount.sources.warehouse import REJECT_LOG, Warehouse


def seed_quarter_counts(wh: Warehouse) -> None:
    """Count the stored hires once, before the stream adds to them."""
    wh.append(QUARTER_COUNTS, quarter_counts(wh.read(HIRED_EMPLOYEES.name)), txn="seed")


def quarter_report(wh: Warehouse, year: int) -> DataFrame:
    """hires_by_quarter from the kept counts, joined to the current departments and jobs."""
    counts = wh.read(QUARTER_COUNTS).where(F.col("year") == year)
    by_ids = counts.groupBy("department_id", "job_id").agg(
        *[F.sum(F.when(F.col("quarter") == i + 1, F.col("hires")).otherwise(0)).alias(q) for i, q in enumerate(QUARTERS)]
    )
    depts = wh.read(DEPARTMENTS.name).select(F.col("id").alias("department_id"), "department")
    jobs = wh.read(JOBS.name).select(F.col("id").alias("job_id"), "job")
    joined = lookup_join(lookup_join(by_ids, depts, "department_id"), jobs, "job_id")
    return joined.groupBy("department", "job").agg(
        *[F.sum(q).cast("bigint").alias(q) for q in QUARTERS]
    ).orderBy("department", "job")


def reject_count_report(wh: Warehouse) -> DataFrame:
    return wh.read(REJECT_COUNTS).groupBy("target", "kind").agg(F.sum("rejected").cast("bigint").alias("rejected"))


def transaction_id(batch: DataFrame, name: str, batch_id: int) -> str:
    """Id of a micro-batch's transaction.

    Spark keeps a stream's query id in its checkpoint, so a restart from there
    repeats the id and any other stream has ids of its own.  A micro-batch
    applied by hand, outside a stream, is known by ``name`` alone.
    """
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return "-".join(str(x) for x in (name, query, batch_id) if x is not None)


class RequestBatches:
    """``foreachBatch`` function applying request micro-batches to a warehouse."""

    def __init__(self, wh: Warehouse, name: str = "requests", cross_target: bool = True,
                 count_rejects: bool = True, count_quarters: bool = True):
        """``count_rejects`` and ``count_quarters`` keep the running reject counts
        and the quarter counts of accepted hires (seed those with
        ``seed_quarter_counts`` before the stream starts)."""
        self.wh, self.name, self.cross_target = wh, name, cross_target
        self.count_rejects, self.count_quarters = count_rejects, count_quarters

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return

        def counts(tx, decided):
            if self.count_rejects:
                tx.append(REJECT_COUNTS, reject_counts(decided))
            if self.count_quarters:
                tx.append(QUARTER_COUNTS, quarter_counts(hire_rows(decided[HIRED_EMPLOYEES.name])))

        apply_requests(self.wh, batch, self.cross_target, transaction_id(batch, self.name, batch_id), counts, once=True)
        for table in (*TABLES, RECEIPTS, REJECT_LOG, REJECT_COUNTS, QUARTER_COUNTS):
            self.wh.merge_folders(table)


class LateRequestBatches:
    """``foreachBatch`` function that keeps the store as if requests had come in send order."""

    def __init__(self, wh: Warehouse, name: str = "deliveries"):
        self.wh, self.name = wh, name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        settle(self.wh, batch, transaction_id(batch, self.name, batch_id))
        for table in (*TABLES, RECEIPTS, REJECT_LOG, CLAIMS):
            self.wh.merge_folders(table)


class LineBatches:
    """``foreachBatch`` function loading hire export lines into a warehouse; files may arrive in any order."""

    def __init__(self, wh: Warehouse, name: str = "lines"):
        self.wh, self.name = wh, name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        settle_lines(self.wh, batch, transaction_id(batch, self.name, batch_id))
        for table in (HIRED_EMPLOYEES.name, ACCEPTED_LINES, REJECT_LOG):
            self.wh.merge_folders(table)


def start(
    spark: SparkSession,
    source: str,
    schema,
    process,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a file stream over ``source`` (a folder or pattern) applying ``process`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Entry points over a data folder -------------------------------------------------

DEFAULT_YEAR = 2021


def run_request_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    count_rejects: bool = True,
    count_quarters: bool = True,
) -> Warehouse:
    """Stream the folder's ingest requests into a new warehouse seeded with its stored tables."""
    wh = seeded_warehouse(spark, folder)
    if count_quarters:
        seed_quarter_counts(wh)
    query = start(
        spark,
        dataset_pattern(folder, "ingest_requests"),
        schema_of(spark, folder, "ingest_requests"),
        RequestBatches(wh, count_rejects=count_rejects, count_quarters=count_quarters),
        work_folder(spark, "request-stream"),
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    return wh


def continue_request_stream(spark: SparkSession, root: str, source: str, schema, checkpoint: str) -> Warehouse:
    """Open the store that an earlier run left under ``root`` and stream further requests into it.

    With the earlier run's ``checkpoint`` the stream goes on where it stopped;
    with a new one it reads its whole source, and requests that have a
    receipt already are not applied again.
    """
    wh = Warehouse(spark, root)
    start(spark, source, schema, RequestBatches(wh), checkpoint).awaitTermination()
    return wh


def ingest_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    wh = run_request_stream(spark, folder, count_rejects=False, count_quarters=False)
    return wh.read(RECEIPTS).select("request_id", "target", "refused", "inserted", "rejected")


def ingest_into_reopened_store_query(spark: SparkSession, folder: str) -> DataFrame:
    """Two streams fill one store in turn: departments and jobs first, then, in
    the store reopened from its location, everything else."""
    root = seeded_warehouse(spark, folder).root
    schema = schema_of(spark, folder, "ingest_requests")
    dimensions = F.coalesce(F.col("target").isin(DEPARTMENTS.name, JOBS.name), F.lit(False))
    for part in (dimensions, ~dimensions):
        wh = Warehouse(spark, root)
        process = RequestBatches(wh, count_rejects=False, count_quarters=False)
        checkpoint = work_folder(spark, "request-stream")
        start(spark, dataset_pattern(folder, "ingest_requests"), schema, lambda rows, i: process(rows.where(part), i), checkpoint).awaitTermination()
    return wh.read(RECEIPTS).select("request_id", "target", "refused", "inserted", "rejected")


def stream_reject_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return reject_count_report(run_request_stream(spark, folder, count_quarters=False))


def stream_hires_by_quarter_query(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return quarter_report(run_request_stream(spark, folder, count_rejects=False), year)


def stream_hire_files_query(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder)
    query = start(
        spark,
        dataset_pattern(folder, "hire_lines"),
        schema_of(spark, folder, "hire_lines"),
        LineBatches(wh),
        work_folder(spark, "line-stream"),
    )
    query.awaitTermination()
    return hires_from_lines(wh)


def settle_late_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    """Requests streamed in order of arrival: the records whose first answer a late request has changed."""
    wh = seeded_warehouse(spark, folder)
    start(
        spark, dataset_pattern(folder, "request_deliveries"), schema_of(spark, folder, "request_deliveries"), LateRequestBatches(wh), work_folder(spark, "delivery-stream")
    ).awaitTermination()
    return corrected_answers(wh)
