"""Applying JSON ingest requests to the stored tables.

Requests apply once each (redeliveries of a request_id are copies) and in
request_id order.  A request refused by the size or structure gate changes
nothing and logs nothing.  Records of accepted requests apply in array
order:

* department and job records are inserted unless the id is stored or was
  inserted by an earlier record (``id already exists``);
* hire records get the first failing rule of the hire load, then
  ``id already exists`` when the id is stored or inserted earlier.

"Earlier" is the order (request_id, position), so the whole set of requests
is decided by aggregations and joins rather than a loop.  With
``cross_target=True`` a hire also sees departments and jobs inserted by
requests with a smaller request_id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.datetimes import with_iso_datetime
from headcount.operators.keys import ID_EXISTS, mark_first_valid, reject_taken_ids
from headcount.operators.numbering import numbered
from headcount.operators.validation import hire_rule_reason
from headcount.plans.migration import reason_kind, seeded_warehouse
from headcount.schema import DEPARTMENTS, HIRED_EMPLOYEES, JOBS
from headcount.session import stage
from headcount.sources.folder import read_requests, read_store
from headcount.sources.requests import MAX_RECORDS, gated_requests, size_gate, structure_gate, unnest
from headcount.sources.warehouse import Transaction, Warehouse

StoredHires = Callable[[int | None, int | None], DataFrame]
RECORD_ORDER = ["request_id", "position"]
RECEIPTS = "receipts"
REJECT_COUNTS = "reject_counts"
QUARTER_COUNTS = "quarter_counts"
REFUSED_KIND = "request refused"


def dimension_record_verdicts(records: DataFrame, stored: DataFrame, target: str) -> DataFrame:
    """Records of one dimension target with ``reason`` (null when inserted)."""
    recs = records.where(F.col("target") == target).select(*RECORD_ORDER, "target", "id", "label")
    marked = mark_first_valid(recs, "id", RECORD_ORDER, stored)
    return marked.withColumn("reason", F.when(~F.col("accepted"), F.lit(ID_EXISTS))).drop("accepted")


def hire_record_verdicts(records: DataFrame, departments: DataFrame, jobs: DataFrame, hires: DataFrame | StoredHires) -> DataFrame:
    """Hire records with ``reason`` (null when inserted) and the typed values.

    ``hires`` is the hire table, or a function that gives its rows around a range of ids.
    """
    recs = records.where(F.col("target") == HIRED_EMPLOYEES.name).select(
        *RECORD_ORDER,
        "target",
        F.col("id").cast("string").alias("id"),
        "name",
        "datetime",
        F.col("department_id").cast("string").alias("department_id"),
        F.col("job_id").cast("string").alias("job_id"),
        F.col("id").alias("id_value"),
        F.col("department_id").alias("department_id_value"),
        F.col("job_id").alias("job_id_value"),
    )
    # Written once, as several results read it.
    ruled = stage(hire_rule_reason(with_iso_datetime(recs, "datetime", utc="hired_at"), departments, jobs), "hire-records")
    if not isinstance(hires, DataFrame):
        hires = hires(*ruled.agg(F.min("id_value"), F.max("id_value")).first())
    return reject_taken_ids(ruled, "id_value", RECORD_ORDER, RECORD_ORDER, hires)


def available_dimension(stored: DataFrame, verdicts: DataFrame, label: str) -> DataFrame:
    """id, label, available_from: stored rows (null) plus ids inserted by requests."""
    inserted = verdicts.where(F.col("reason").isNull()).select(
        "id", F.col("label").alias(label), F.col("request_id").alias("available_from")
    )
    base = stored.select("id", label, F.lit(None).cast("bigint").alias("available_from"))
    return base.unionByName(inserted)


def hire_rows(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("reason").isNull()).select(
        F.col("id_value").alias("id"), "name", "datetime",
        F.col("department_id_value").alias("department_id"), F.col("job_id_value").alias("job_id"),
    )


def dimension_rows(verdicts: DataFrame, label: str) -> DataFrame:
    return verdicts.where(F.col("reason").isNull()).select("id", F.col("label").alias(label))


def hire_reject_entries(verdicts: DataFrame) -> DataFrame:
    """request_id, position, table_name, record (JSON object), reason for rejected hire records."""
    record = F.to_json(F.struct(
        F.col("id_value").alias("id"), "name", "datetime",
        F.col("department_id_value").alias("department_id"), F.col("job_id_value").alias("job_id"),
    ))
    return verdicts.where(F.col("reason").isNotNull()).select(
        *RECORD_ORDER, F.lit(HIRED_EMPLOYEES.name).alias("table_name"), record.alias("record"), "reason"
    )


def dimension_reject_entries(verdicts: DataFrame, target: str, label: str) -> DataFrame:
    record = F.to_json(F.struct("id", F.col("label").alias(label)))
    return verdicts.where(F.col("reason").isNotNull()).select(
        *RECORD_ORDER, F.lit(target).alias("table_name"), record.alias("record"), "reason"
    )


def receipts(gated: DataFrame, verdicts: DataFrame, target: str | None = None) -> DataFrame:
    """One receipt per request: request_id, target, refused, inserted, rejected, errors.

    ``errors`` lists (position, reason) of the rejected records by position;
    a request has at most 1000 records, so the list is bounded.
    """
    reqs = gated if target is None else gated.where(F.col("target") == target)
    per_request = verdicts.groupBy("request_id").agg(
        F.count_if(F.col("reason").isNull()).alias("inserted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.sort_array(F.collect_list(F.when(
            F.col("reason").isNotNull(), F.struct(F.col("position").cast("int").alias("position"), "reason")
        ))).alias("errors"),
    )
    joined = reqs.select("request_id", "target", "refused").join(per_request, "request_id", "left")
    empty = F.array().cast("array<struct<position:int,reason:string>>")
    return joined.select(
        "request_id", "target", "refused",
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce("errors", empty).alias("errors"),
    )


def decide_requests(
    requests: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    hires: DataFrame | StoredHires,
    cross_target: bool = False,
) -> dict[str, DataFrame]:
    """Gate and decide every record of the requests against the given tables.

    Returns ``gated`` (one row per request) and the record verdicts
    ``departments``, ``jobs`` and ``hired_employees``.  Each is staged once,
    as it feeds a table, the reject log and the receipts; a target without
    accepted requests is not computed at all.
    """
    gated = stage(gated_requests(requests), "requests")
    present = {r.target for r in gated.where(~F.col("refused")).select("target").distinct().collect()}
    records = unnest(gated)
    empty = records.sparkSession.createDataFrame([], dimension_record_verdicts(records, departments, DEPARTMENTS.name).schema)
    dims = [
        dimension_record_verdicts(records, stored, t)
        for t, stored in ((DEPARTMENTS.name, departments), (JOBS.name, jobs))
        if t in present
    ]
    if dims:
        dim_v = stage(dims[0] if len(dims) == 1 else dims[0].unionByName(dims[1]), "dimension-records")
    else:
        dim_v = empty
    dept_v = dim_v.where(F.col("target") == DEPARTMENTS.name)
    job_v = dim_v.where(F.col("target") == JOBS.name)
    if cross_target:
        dept_lookup = available_dimension(departments, dept_v, DEPARTMENTS.label)
        job_lookup = available_dimension(jobs, job_v, JOBS.label)
    else:
        dept_lookup, job_lookup = departments, jobs
    if HIRED_EMPLOYEES.name in present:
        hire_v = hire_record_verdicts(records, dept_lookup, job_lookup, hires)
    else:
        hire_v = records.sparkSession.createDataFrame([], _HIRE_VERDICT_SCHEMA)
    return {"gated": gated, "present": present, DEPARTMENTS.name: dept_v, JOBS.name: job_v, HIRED_EMPLOYEES.name: hire_v}


_HIRE_VERDICT_SCHEMA = (
    "request_id bigint, position int, target string, id string, name string, datetime string, "
    "department_id string, job_id string, id_value bigint, department_id_value bigint, job_id_value bigint, "
    "hired_at timestamp_ntz, reason string"
)


def all_receipts(decided: dict[str, DataFrame]) -> DataFrame:
    verdicts = decided[DEPARTMENTS.name].select(*RECORD_ORDER, "reason").unionByName(
        decided[JOBS.name].select(*RECORD_ORDER, "reason")
    ).unionByName(decided[HIRED_EMPLOYEES.name].select(*RECORD_ORDER, "reason"))
    return receipts(decided["gated"], verdicts)


def reject_counts(decided: dict[str, DataFrame]) -> DataFrame:
    """target, kind, rejected: rejected records per kind, refused requests as one each."""
    parts = [
        decided[t].where(F.col("reason").isNotNull()).select(F.lit(t).alias("target"), reason_kind(F.col("reason")).alias("kind"))
        for t in (DEPARTMENTS.name, JOBS.name, HIRED_EMPLOYEES.name)
    ]
    refused = decided["gated"].where("refused").select("target", F.lit(REFUSED_KIND).alias("kind"))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(refused)
    return rows.groupBy("target", "kind").agg(F.count("*").alias("rejected"))


def reject_counts_of(answers: DataFrame) -> DataFrame:
    """``reject_counts`` worked out from receipts."""
    kinds = F.transform("errors", lambda e: reason_kind(e["reason"]))
    rows = answers.select("target", F.explode(F.when(F.col("refused"), F.array(F.lit(REFUSED_KIND))).otherwise(kinds)).alias("kind"))
    return rows.groupBy("target", "kind").agg(F.count("*").alias("rejected"))


def quarter_counts(hires: DataFrame) -> DataFrame:
    """department_id, job_id, year, quarter, hires of the hires with a valid datetime (UTC)."""
    t = with_iso_datetime(hires.select("department_id", "job_id", "datetime"), "datetime", utc="at")
    return t.groupBy(
        "department_id", "job_id", F.year("at").alias("year"), F.quarter("at").alias("quarter")
    ).agg(F.count("at").alias("hires")).where(F.col("hires") > 0)


def inserted_rows(decided: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows that the requests add to each table; tables without accepted requests are left out."""
    rows = {spec.name: dimension_rows(decided[spec.name], spec.label) for spec in (DEPARTMENTS, JOBS)} | {HIRED_EMPLOYEES.name: hire_rows(decided[HIRED_EMPLOYEES.name])}
    return {table: rows[table] for table in rows if table in decided["present"]}


def reject_entries(decided: dict[str, DataFrame]) -> DataFrame:
    """table_name, record, reason of every rejected record."""
    entries = hire_reject_entries(decided[HIRED_EMPLOYEES.name])
    for spec in (DEPARTMENTS, JOBS):
        entries = entries.unionByName(dimension_reject_entries(decided[spec.name], spec.name, spec.label))
    return entries.select("table_name", "record", "reason")


def apply_requests(wh: Warehouse, requests: DataFrame, cross_target: bool = True, txn: str | None = None,
                   extra=None, once: bool = False) -> dict[str, DataFrame] | None:
    """Apply requests to the warehouse: append inserted rows, log rejects, keep receipts.

    All of it commits as one transaction.  With ``txn`` a transaction that
    was already committed is skipped whole (returns None), so replaying it
    changes nothing.  ``extra(tx, decided)`` may add writes to the same
    transaction.  With ``once``, requests that have a receipt are left out.
    Other writers may use the store at the same time: if one gets in between
    with the same ids or requests, everything is decided again.
    """
    low, high = requests.agg(F.min("request_id"), F.max("request_id")).first() if once else (None, None)

    def apply(tx: Transaction) -> dict[str, DataFrame] | None:
        if tx.skip:
            return None
        # Only receipts in the requests' range can match; folders outside it are not opened.
        fresh = requests.join(wh.read(RECEIPTS, low=low, high=high).select("request_id"), "request_id", "left_anti") if once else requests
        hires = HIRED_EMPLOYEES.name
        stored = wh.read(hires) if len(wh.current(hires)) < 2 else lambda low, high: wh.read(hires, low=low, high=high)
        decided = decide_requests(fresh, wh.read(DEPARTMENTS.name), wh.read(JOBS.name), stored, cross_target)
        if hires in decided["present"]:
            tx.depends |= {DEPARTMENTS.name, JOBS.name}
        for table, rows in inserted_rows(decided).items():
            tx.append(table, rows)
        tx.log_rejects(reject_entries(decided))
        tx.append(RECEIPTS, all_receipts(decided))
        if extra is not None:
            extra(tx, decided)
        return decided

    return wh.run(apply, txn)


# Entry points over a data folder -------------------------------------------------


def _decide_hires(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Hire requests alone, decided against the folder's stored tables."""
    return decide_requests(
        read_requests(spark, folder).where(F.col("target") == HIRED_EMPLOYEES.name),
        read_store(spark, folder, DEPARTMENTS.name),
        read_store(spark, folder, JOBS.name),
        read_store(spark, folder, HIRED_EMPLOYEES.name),
    )


def request_size_gate_query(spark: SparkSession, folder: str) -> DataFrame:
    return size_gate(gated_requests(read_requests(spark, folder)))


def request_structure_gate_query(spark: SparkSession, folder: str) -> DataFrame:
    return structure_gate(gated_requests(read_requests(spark, folder)))


def request_unnest_query(spark: SparkSession, folder: str) -> DataFrame:
    return unnest(gated_requests(read_requests(spark, folder))).drop("received_at")


def ingest_department_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder)
    decided = apply_requests(wh, read_requests(spark, folder).where(F.col("target") == DEPARTMENTS.name), cross_target=False)
    return dimension_rows(decided[DEPARTMENTS.name], DEPARTMENTS.label)


def ingest_job_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder)
    decided = apply_requests(wh, read_requests(spark, folder).where(F.col("target") == JOBS.name), cross_target=False)
    return dimension_rows(decided[JOBS.name], JOBS.label)


def ingest_hire_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder)
    reqs = read_requests(spark, folder).where(F.col("target") == HIRED_EMPLOYEES.name)
    decided = apply_requests(wh, reqs, cross_target=False)
    return hire_rows(decided[HIRED_EMPLOYEES.name])


def ingest_receipts_query(spark: SparkSession, folder: str) -> DataFrame:
    decided = _decide_hires(spark, folder)
    verdicts = decided[HIRED_EMPLOYEES.name].select(*RECORD_ORDER, "reason")
    return receipts(decided["gated"], verdicts, HIRED_EMPLOYEES.name).drop("target")


def ingest_reject_entries_query(spark: SparkSession, folder: str) -> DataFrame:
    return hire_reject_entries(_decide_hires(spark, folder)[HIRED_EMPLOYEES.name])


def packed_hire_requests(hires: DataFrame, size: int = MAX_RECORDS) -> DataFrame:
    """request_no, records, body: all hires by id as JSON requests of ``size`` records, the last one shorter.

    Requests are grouped by row number, so each task builds whole requests of
    bounded size wherever the ids lie.
    """
    rows, _ = numbered(hires.select(*HIRED_EMPLOYEES.columns), [F.col("id")])
    request = rows.groupBy((F.floor(F.col("number") / size) + 1).alias("request_no")).agg(F.array_sort(F.collect_list(F.struct("number", "row"))).alias("rows"))
    body = F.to_json(F.struct(F.transform("rows", lambda r: r["row"]).alias("records")))
    return request.select("request_no", F.size("rows").alias("records"), body.alias("body"))


def pack_hire_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    """All stored hires packed into ingest requests, to fill another copy of the store."""
    return packed_hire_requests(read_store(spark, folder, HIRED_EMPLOYEES.name))
