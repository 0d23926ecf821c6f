"""Keeping the store as if requests had come in send order, whatever order they arrive in.

A request that arrives late can take an id that a later one was given, or
bring the department that earlier answers missed.  So every record of the
accepted requests is kept as a claim, with the moments of arrival from which
its department and job are known.  When requests arrive, only the claims that
they touch are decided again: those of the same ids, and hires that waited for
a department or job.  What changes is corrected everywhere in one
transaction: tables, reject log, receipts and claims.

Of the claims to one id the first in send order wins among those that break
no other rule.  Looking at the least moment from which an earlier claim was
good tells both today's answer and the one given at first, so results do not
depend on how arrivals are cut into batches.

Hire export lines need less: a late line can only take an id from a later
line, so the lines behind the stored hires are all that is kept of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.datetimes import with_iso_datetime
from headcount.operators.keys import ID_EXISTS, reject_taken_ids
from headcount.operators.running import with_least_before
from headcount.operators.validation import form_reason, unknown_reason
from headcount.plans.ingest import RECEIPTS, RECORD_ORDER, dimension_reject_entries, hire_reject_entries, receipts
from headcount.plans.migration import LINE_ORDER, LOADED, accepted_hires, hire_rejects, ruled_hire_lines, seeded_warehouse
from headcount.plans.reports import QUARTERS, hires_by_quarter
from headcount.schema import CLAIM_SCHEMA, DEPARTMENTS, HIRED_EMPLOYEES, JOBS
from headcount.session import stage
from headcount.sources.folder import read_dataset
from headcount.sources.requests import gated_requests, unnest
from headcount.sources.warehouse import REJECT_LOG, Transaction, Warehouse

CLAIMS = "claims"
ACCEPTED_LINES = "accepted_lines"
ALWAYS = -(1 << 63)  # known before any request arrived
COLUMNS = CLAIM_SCHEMA.names


def _is_hire() -> Column:
    return F.col("target") == HIRED_EMPLOYEES.name


def new_claims(gated: DataFrame) -> DataFrame:
    """The records of the accepted requests as claims, not yet decided; ``flaw`` is a rule that their own fields break."""
    numbers = ["id", "department_id", "job_id"]
    records = unnest(gated).withColumnRenamed("received_at", "arrival")
    # The rules read text, as in an export line.
    texts = records.select(*[F.col(c).cast("string").alias(c) if c in numbers else F.col(c) for c in records.columns], *[F.col(c).alias(f"{c}_value") for c in numbers])
    judged = with_iso_datetime(texts, "datetime", utc="hired_at").withColumn("flaw", F.when(_is_hire(), form_reason()))
    claims = judged.drop(*numbers).withColumnsRenamed({f"{c}_value": c for c in numbers})
    return claims.select(*[(F.col(f.name) if f.name in claims.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in CLAIM_SCHEMA])


def _stored_before(stored: DataFrame, claims: DataFrame) -> DataFrame:
    """Ids of a table that no claim brought in, with a true ``stored``."""
    return stored.select("id").join(claims.filter("reason is null").select("id"), "id", "left_anti").distinct().withColumn("stored", F.lit(True))


def _taken(rows: DataFrame, stored: DataFrame, valid_from: Column) -> DataFrame:
    """Add ``taken_from``: the moment from which the id was gone for this claim, null while it is not."""
    earlier = with_least_before(rows, ["id"], RECORD_ORDER, valid_from, "earlier")
    return earlier.join(stored, "id", "left").withColumn("taken_from", F.when(F.col("stored"), F.lit(ALWAYS)).otherwise(F.col("earlier"))).drop("stored", "earlier")


def _known_from(hires: DataFrame, field: str, claims: DataFrame, stored: DataFrame) -> DataFrame:
    """Set ``<field>_from``: the moment from which a hire's department or job, brought in by an earlier request, was there."""
    key, name = f"{field}_id", f"{field}_from"
    hires = hires.drop(name).join(stored.select(F.col("id").alias(key), "stored"), key, "left")
    there = hires.filter("stored").drop("stored").withColumn(name, F.lit(ALWAYS))
    open_ = hires.filter("stored is null").drop("stored")
    brought = claims.join(open_.select(F.col(key).alias("id")).distinct(), "id", "left_semi")
    events = open_.unionByName(brought.select(F.col("id").alias(key), *RECORD_ORDER, F.col("arrival").alias("brought")), allowMissingColumns=True)
    found = with_least_before(events, [key], RECORD_ORDER, "brought", name).filter("target is not null").drop("brought")
    return there.unionByName(found)


def _answers(taken: DataFrame) -> DataFrame:
    """Set ``reason`` as of now and, for new claims, ``first_reason`` as of their arrival."""

    def answer(until: Column | None) -> Column:
        missed = lambda moment: moment.isNull() if until is None else moment.isNull() | (moment > until)
        return F.coalesce(
            F.col("flaw"),
            F.when(_is_hire() & missed(F.col("department_from")), unknown_reason("department_id", F.col("department_id"))),
            F.when(_is_hire() & missed(F.col("job_from")), unknown_reason("job_id", F.col("job_id"))),
            F.when(~missed(F.col("taken_from")), F.lit(ID_EXISTS)),
        )

    now, first = answer(None), answer(F.col("arrival"))
    return taken.withColumn("now", now).withColumn("first_reason", F.when(F.col("is_new"), first).otherwise(F.col("first_reason")))


def decide(wh: Warehouse, new: DataFrame) -> DataFrame:
    """The new claims and the earlier ones whose answer or knowledge changes.

    Claim columns with today's ``reason``; ``was`` is the answer so far and
    ``is_new`` marks claims that have just arrived.
    """
    old = wh.read(CLAIMS).withColumn("is_new", F.lit(False))
    new = new.withColumn("is_new", F.lit(True))
    decided, brought, stored = [], {}, {}
    for table in (DEPARTMENTS.name, JOBS.name):
        arrived, earlier = new.filter(F.col("target") == table), old.filter(F.col("target") == table)
        brought[table], stored[table] = earlier.unionByName(arrived), _stored_before(wh.read(table), earlier)
        rivals = arrived.unionByName(earlier.join(arrived.select("id").distinct(), "id", "left_semi"))
        decided.append(_answers(_taken(rivals, stored[table], F.col("arrival"))))

    hires = old.filter(_is_hire())
    waiting = hires.filter("flaw is null and (department_from is null or job_from is null)")
    just = [new.filter(F.col("target") == t).select(F.col("id").alias(f"{f}_id"), F.lit(True).alias(f"{f}_came")).distinct() for t, f in ((DEPARTMENTS.name, "department"), (JOBS.name, "job"))]
    waiting = waiting.join(just[0], "department_id", "left").join(just[1], "job_id", "left").filter("department_came or job_came").drop("department_came", "job_came")
    asked = new.filter(_is_hire() & F.col("flaw").isNull()).unionByName(waiting)
    for table, field in ((DEPARTMENTS.name, "department"), (JOBS.name, "job")):
        asked = _known_from(asked, field, brought[table], stored[table])
    asked = stage(asked, "asked-claims")
    # Null unless both are known.
    valid_from = F.when(F.col("department_from").isNotNull() & F.col("job_from").isNotNull(), F.greatest("arrival", "department_from", "job_from"))
    ids = asked.filter(valid_from.isNotNull()).select("id").distinct()
    others = hires.filter("flaw is null").join(ids, "id", "left_semi").join(asked.select(*RECORD_ORDER), RECORD_ORDER, "left_anti")
    low, high = asked.agg(F.min("id"), F.max("id")).first()
    held = wh.read(HIRED_EMPLOYEES.name, low=low, high=high).join(ids, "id", "left_semi")
    decided.append(_answers(_taken(asked.unionByName(others), _stored_before(held, others), valid_from)))
    decided.append(new.filter(_is_hire() & F.col("flaw").isNotNull()).withColumn("now", F.col("flaw")).withColumn("first_reason", F.col("flaw")))

    columns = [*COLUMNS, "is_new", "now"]
    every = decided[0].select(*columns)
    for part in decided[1:]:
        every = every.unionByName(part.select(*columns))
    every = every.withColumnRenamed("reason", "was").withColumnRenamed("now", "reason")
    before = old.select(*RECORD_ORDER, F.struct("department_from", "job_from").alias("knew"))
    knows = F.struct("department_from", "job_from")
    late = every.filter("not is_new").join(before, RECORD_ORDER).filter(~F.col("was").eqNullSafe(F.col("reason")) | ~F.col("knew").eqNullSafe(knows)).drop("knew")
    return every.filter("is_new").unionByName(late)


def _entries(claims: DataFrame) -> DataFrame:
    """Reject-log entries of rejected claims; they carry request_id and position, by which they can be corrected."""
    hires = claims.filter(_is_hire()).select("*", *[F.col(c).alias(f"{c}_value") for c in ("id", "department_id", "job_id")])
    entries = hire_reject_entries(hires)
    for spec in (DEPARTMENTS, JOBS):
        entries = entries.unionByName(dimension_reject_entries(claims.filter(F.col("target") == spec.name), spec.name, spec.label))
    return entries


def settle(wh: Warehouse, deliveries: DataFrame, txn: str | None = None) -> None:
    """Apply deliveries (delivery_id, request_id, target, body) and correct earlier answers that they change.

    A request counts from its first delivery; further ones change nothing.
    Everything is one transaction, so a failure leaves no part of it.
    """
    rows = deliveries.select("request_id", "target", F.col("delivery_id").alias("received_at"), "body")
    low, high = rows.agg(F.min("request_id"), F.max("request_id")).first()
    if low is None:
        return

    def apply(tx: Transaction) -> None:
        if tx.skip:
            return
        tx.depends |= {DEPARTMENTS.name, JOBS.name, HIRED_EMPLOYEES.name, CLAIMS}
        answered = wh.read(RECEIPTS, low=low, high=high)
        gated = stage(gated_requests(rows.join(answered.select("request_id"), "request_id", "left_anti")), "requests")
        changed = stage(decide(wh, stage(new_claims(gated), "new-claims")), "settled-claims")
        late = changed.filter("not is_new")
        requests = gated.select("request_id", "target", "refused")
        verdicts = changed.select(*RECORD_ORDER, "reason")
        if not late.isEmpty():
            tx.withdraw(CLAIMS, late, RECORD_ORDER)
            tx.withdraw(REJECT_LOG, late.filter("was is not null"), RECORD_ORDER)
            touched = late.select("request_id").distinct()
            tx.withdraw(RECEIPTS, touched, ["request_id"])
            requests = requests.unionByName(wh.read(RECEIPTS).join(touched, "request_id", "left_semi").select("request_id", "target", "refused"))
            same = wh.read(CLAIMS).join(touched, "request_id", "left_semi").join(late.select(*RECORD_ORDER), RECORD_ORDER, "left_anti")
            verdicts = verdicts.unionByName(same.select(*RECORD_ORDER, "reason"))
        for spec in (DEPARTMENTS, JOBS, HIRED_EMPLOYEES):
            mine = changed.filter(F.col("target") == spec.name)
            gone = mine.filter("not is_new and was is null and reason is not null")
            if not gone.isEmpty():
                tx.withdraw(spec.name, gone, ["id"])
            came = mine.filter("reason is null and (is_new or was is not null)")
            tx.append(spec.name, came.select(*[F.col("label").alias(c) if c == spec.label else F.col(c) for c in spec.columns]))
        tx.log_rejects(_entries(changed.filter("is_new or not (was <=> reason) or was is not null")))
        tx.append(RECEIPTS, receipts(requests, verdicts))
        tx.append(CLAIMS, changed.select(*COLUMNS))

    wh.run(apply, txn)


def settle_lines(wh: Warehouse, lines: DataFrame, txn: str | None = None) -> None:
    """Load hire export lines (file_name, line_no, line) so that files may come in any order.

    The first valid line of an id, by file name and line number, holds it.  If a
    later line was accepted before, its hire is replaced and the line
    is logged as rejected.  Hires that no line brought in always keep their ids.
    Departments and jobs are those stored when a line arrives.
    """

    def apply(tx: Transaction) -> None:
        if tx.skip:
            return
        tx.depends.add(ACCEPTED_LINES)
        ruled = ruled_hire_lines(lines, wh.read(DEPARTMENTS.name), wh.read(JOBS.name), LOADED)
        valid = ruled.filter("reason is null")
        low, high = valid.agg(F.min("id_value"), F.max("id_value")).first()
        brought = wh.read(ACCEPTED_LINES, low=low, high=high)
        others = wh.read(HIRED_EMPLOYEES.name, low=low, high=high).join(brought.select("id"), "id", "left_anti")
        # An accepted line stands before new copies of itself.
        earlier = brought.withColumnRenamed("id", "id_value").join(valid.select("id_value").distinct(), "id_value", "left_semi").withColumn("line_tag", F.lit(-1).cast("long"))
        rivals = ruled.unionByName(stage(earlier, "rival-lines"), allowMissingColumns=True)
        verdicts = reject_taken_ids(rivals, "id_value", LINE_ORDER, ["line_tag", "id_value"], others)
        new, lost = verdicts.filter("line_tag >= 0"), verdicts.filter("line_tag < 0 and reason is not null")
        if not lost.isEmpty():
            ids = lost.select(F.col("id_value").alias("id"))
            tx.withdraw(HIRED_EMPLOYEES.name, ids, ["id"])
            tx.withdraw(ACCEPTED_LINES, ids, ["id"])
        tx.append(HIRED_EMPLOYEES.name, accepted_hires(new))
        tx.append(ACCEPTED_LINES, new.filter("reason is null").select(F.col("id_value").alias("id"), "file_name", "line_no", "line"))
        tx.log_rejects(hire_rejects(new.unionByName(lost)))

    wh.run(apply, txn)


def hires_from_lines(wh: Warehouse) -> DataFrame:
    """The stored hires that export lines brought in."""
    return wh.read(HIRED_EMPLOYEES.name).join(wh.read(ACCEPTED_LINES).select("id"), "id", "left_semi").select(*HIRED_EMPLOYEES.columns)


def report_change(earlier: Warehouse, later: Warehouse, year: int) -> DataFrame:
    """department, job, quarter, hires_earlier, hires_later where the yearly report of two stores differs.

    A department and job that one report lacks count 0 there.  The stores may
    be one store as of two moments.
    """
    counts = []
    for wh, name in ((earlier, "hires_earlier"), (later, "hires_later")):
        report = hires_by_quarter(wh.read(HIRED_EMPLOYEES.name), wh.read(DEPARTMENTS.name), wh.read(JOBS.name), year)
        by_quarter = F.posexplode(F.array(*QUARTERS)).alias("quarter", name)
        counts.append(report.select("department", "job", by_quarter).withColumn("quarter", F.col("quarter") + 1))
    both = counts[0].join(counts[1], ["department", "job", "quarter"], "full").fillna(0, ["hires_earlier", "hires_later"])
    return both.filter("hires_earlier != hires_later")


def corrected_answers(wh: Warehouse) -> DataFrame:
    """request_id, position, target, first_reason, final_reason of the records whose answer has changed."""
    changed = wh.read(CLAIMS).filter(~F.col("first_reason").eqNullSafe(F.col("reason")))
    return changed.select(*RECORD_ORDER, "target", "first_reason", F.col("reason").alias("final_reason"))


def report_change_between_moments_query(
    spark: SparkSession, folder: str, year: int = 2021, earlier: str = "2021-12-31T23:59:59.999999Z", later: str = "2022-12-31T23:59:59.999999Z"
) -> DataFrame:
    """How the report of a year changed between two moments, with the requests that had been received by each."""
    wh = seeded_warehouse(spark, folder)
    deliveries, views = read_dataset(spark, folder, "request_deliveries"), {}
    for moment in sorted({earlier, later}, key=dt.datetime.fromisoformat):
        settle(wh, deliveries.filter(F.col("received_at") <= F.lit(moment).cast("timestamp")))
        views[moment] = wh.frozen()
    return report_change(views[earlier], views[later], year)
