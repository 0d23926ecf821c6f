"""JSON ingest requests: size gate, structure gate and unnesting.

A request is ``{"records": [...]}`` sent for one target table.  It is refused
whole, before any record is looked at, when

* the body is not a JSON object with a ``records`` array of 1 to 1000
  elements (size gate), or
* some record lacks a required field or holds a value of the wrong type
  (structure gate), or
* it names a target table that takes no requests.

Integer fields accept a JSON integer, a number with zero fraction, ``true``
(1), ``false`` (0) or a string of an optional sign and ASCII digits, within
64 bits.  Text fields accept a JSON string of at least one character.
Unknown keys are ignored.

The body is parsed into a ``VARIANT`` once.  Each record is checked and
coerced by one ``transform`` over the request's own array, so neither gate
needs a shuffle; only accepted requests are exploded into record rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RECORDS = 1000
LARGEST_VARIANT = 16_000_000  # bytes; a longer body may not fit
DEPARTMENTS, JOBS, HIRES = "departments", "jobs", "hired_employees"

# Required fields of a record per target: (field, kind).
REQUIRED = {
    DEPARTMENTS: [("id", "int"), ("department", "text")],
    JOBS: [("id", "int"), ("job", "text")],
    HIRES: [("id", "int"), ("name", "text"), ("datetime", "text"), ("department_id", "int"), ("job_id", "int")],
}


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: redelivered copies are identical, so any one stands for all.

    An aggregation (not a window), so copies are combined before the shuffle.
    """
    others = [c for c in requests.columns if c not in ("request_id", "received_at")]
    return requests.groupBy("request_id").agg(
        *[F.first(c).alias(c) for c in others], F.min("received_at").alias("received_at")
    )


def _value(record: Column, name: str) -> Column:
    return F.try_variant_get(record, f"$.{name}", "variant")


def _as_int(value: Column) -> tuple[Column, Column]:
    """(accepted, bigint) for an integer field value."""
    kind = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "double")
    text = F.try_variant_get(value, "$", "string")
    as_long = F.try_variant_get(value, "$", "bigint")
    shaped = (
        (kind == "BIGINT")
        | (kind == "BOOLEAN")
        | kind.rlike("\\ADECIMAL\\([0-9]+,0\\)\\z")
        | ((kind == "DOUBLE") & (number == F.rint(number)))
        | ((kind == "STRING") & text.rlike("\\A[+-]?[0-9]+\\z"))
    )
    ok = F.coalesce(shaped, F.lit(False)) & as_long.isNotNull()
    return ok, F.when(ok, as_long)


def _as_text(value: Column) -> tuple[Column, Column]:
    """(accepted, string) for a text field value."""
    text = F.try_variant_get(value, "$", "string")
    ok = F.coalesce((F.schema_of_variant(value) == "STRING") & (F.length(text) >= 1), F.lit(False))
    return ok, F.when(ok, text)


def _checked_record(target: Column):
    """Lambda for ``transform``: one record to a struct of coerced fields and ``ok``."""

    def check(record: Column) -> Column:
        fields = {}
        for name, kind in {f: k for t in REQUIRED.values() for f, k in t}.items():
            fields[name] = (_as_int if kind == "int" else _as_text)(_value(record, name))
        oks = {
            t: F.lit(True) if not req else _all([fields[f][0] for f, _ in req])
            for t, req in REQUIRED.items()
        }
        ok = F.when(target == DEPARTMENTS, oks[DEPARTMENTS]).when(target == JOBS, oks[JOBS]).otherwise(oks[HIRES])
        label = F.when(target == DEPARTMENTS, fields["department"][1]).when(target == JOBS, fields["job"][1])
        is_hire = target == HIRES
        return F.struct(
            ok.alias("ok"),
            fields["id"][1].alias("id"),
            label.alias("label"),
            F.when(is_hire, fields["name"][1]).alias("name"),
            F.when(is_hire, fields["datetime"][1]).alias("datetime"),
            F.when(is_hire, fields["department_id"][1]).alias("department_id"),
            F.when(is_hire, fields["job_id"][1]).alias("job_id"),
        )

    return check


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _records_of_huge(body: Column) -> Column:
    """The records of a body that is too long for one ``VARIANT``: cut apart first, then parsed one by one.

    A record that is a string holding an object's JSON text counts as that object.
    """
    texts = F.from_json(body, "records array<string>", {"maxStringLen": str(2**31 - 1)})["records"]
    return F.transform(texts, lambda r: F.coalesce(F.try_parse_json(r), F.parse_json(F.lit("null"))))


def gated_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with ``size``, ``size_refused``, ``position`` (first bad record),
    ``refused`` and ``checked``: the coerced records of requests passing the size gate.

    Bodies are parsed where they are read, and redelivered copies are then
    combined by request_id.  Filters on the result stop at that aggregation,
    so the parse is never copied into them.
    """
    # A repeated key is valid JSON; its last value counts.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = requests.select("request_id", "target", "received_at", "body")
    whole = F.try_variant_get(F.try_parse_json(F.col("body")), "$.records", "array<variant>")
    records = F.when(F.octet_length("body") > LARGEST_VARIANT, _records_of_huge(F.col("body"))).otherwise(whole)
    parsed = rows.withColumn("records", records).drop("body")
    size = F.when(F.col("records").isNotNull(), F.size("records")).cast("int")
    sized = parsed.withColumn("size", size)
    size_refused = F.col("size").isNull() | (F.col("size") < 1) | (F.col("size") > MAX_RECORDS)
    sized = sized.withColumn("size_refused", size_refused)
    checked = F.when(~F.col("size_refused"), F.transform("records", _checked_record(F.col("target"))))
    out = sized.withColumn("checked", checked).drop("records")
    position = F.array_min(F.transform("checked", lambda r, i: F.when(~r["ok"], i))).cast("int")
    out = out.withColumn("position", position)
    known = F.coalesce(F.col("target").isin(*REQUIRED), F.lit(False))
    per_row = out.withColumn("refused", F.col("size_refused") | F.col("position").isNotNull() | ~known)
    return distinct_requests(per_row)


def size_gate(gated: DataFrame) -> DataFrame:
    """request_id, target, size, refused (by the size gate)."""
    return gated.select("request_id", "target", "size", F.col("size_refused").alias("refused"))


def structure_gate(gated: DataFrame) -> DataFrame:
    """request_id, target, position for requests that pass the size gate but not the structure gate."""
    return gated.where(~F.col("size_refused") & F.col("position").isNotNull()).select("request_id", "target", "position")


def unnest(gated: DataFrame) -> DataFrame:
    """One row per record of an accepted request: request_id, target, received_at,
    position, id, label, name, datetime, department_id, job_id."""
    accepted = gated.where(~F.col("refused")).select(
        "request_id", "target", "received_at", F.posexplode("checked").alias("position", "rec")
    )
    return accepted.select(
        "request_id",
        "target",
        "received_at",
        F.col("position").cast("int").alias("position"),
        *[F.col("rec")[c].alias(c) for c in ["id", "label", "name", "datetime", "department_id", "job_id"]],
    )
