"""Raw export lines split into positional text fields.

Export files arrive line by line (``file_name``, ``line_no``, ``line``).  A
line is split as CSV with the built-in regular-expression functions: no
header handling, no trimming and no type inference, so every byte of the
line reaches validation, and a blank line or a header line is an ordinary
row that validation rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headcount.functions.text import csv_fields, field
from headcount.operators.numbering import numbered
from headcount.schema import HIRE_FIELDS
from headcount.session import stage

BYTE_ORDER_MARK = "﻿"


def split_lines(lines: DataFrame, names: list[str], line_col: str = "line") -> DataFrame:
    """Add one text column per name: the line's fields in order, null when absent.

    Fields after the last name are ignored.  An empty line gives all nulls.
    """
    parts = "__fields"
    with_parts = lines.withColumn(parts, csv_fields(F.col(line_col)))
    return with_parts.select(*lines.columns, *[field(F.col(parts), i + 1).alias(n) for i, n in enumerate(names)])


def split_hire_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no, line plus the five hire fields as text."""
    return split_lines(lines, HIRE_FIELDS)


def drop_leading_bom(lines: DataFrame, first_line_no: int = 1) -> DataFrame:
    """Remove a byte-order mark at the start of the file's first line."""
    line = F.col("line")
    stripped = F.when(
        (F.col("line_no") == first_line_no) & line.startswith(BYTE_ORDER_MARK), F.substring(line, 2, 1 << 30)
    ).otherwise(line)
    return lines.withColumn("line", stripped)


def split_dimension_lines(lines: DataFrame) -> DataFrame:
    """line_no, line (without a leading byte-order mark), id and label text."""
    return split_lines(drop_leading_bom(lines), ["id", "label"])


# A quoted field from its opening quote up to the closing one, and what follows
# that up to the field's end.  Outside quotes a carriage return ends a record.
_QUOTED = '"(?:[^"]++|"")*+'
_CLOSED = _QUOTED + '"[^,\\r]*+'
_ENDS_OPEN = '\\A(?:(?:' + _CLOSED + '|(?!")[^,\\r]*+)[,\\r])*+' + _QUOTED + '\\z'
_FIELD = '(?:' + _CLOSED + '|' + _QUOTED + '|[^,\\r]*+)'
_RECORD = '\\r' + _FIELD + '(?:,' + _FIELD + ')*+'
CHUNK = 100_000


def _through(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Turn each row's own effect on the quote state into that of all rows up to it.

    ``opens`` and ``stays`` say whether a quoted field is open after the row
    when none, or one, was open before it.
    """
    window = Window.partitionBy(*keys).orderBy(order)
    opens, stays, odd = F.col("opens"), F.col("stays"), F.col("odd")
    # A row either fixes the state, flips it or leaves it alone.
    rows = rows.withColumn("odd", F.sum((opens & ~stays).cast("int")).over(window) % 2 == 1)
    rows = rows.withColumn("fixed", F.last(F.when(opens == stays, opens != odd), ignorenulls=True).over(window))
    after: dict[str, Column] = {c: F.coalesce("fixed", F.lit(was_open)) != odd for c, was_open in (("opens", False), ("stays", True))}
    return rows.withColumns(after).drop("odd", "fixed")


def whole_records(lines: DataFrame) -> DataFrame:
    """CSV records of files that were cut at every line feed: file_name, pos, part, further, record.

    ``lines`` has ``pos``, ``file_name`` and ``line``.  A quoted field keeps
    its line breaks; one that is never closed runs to the end of its file.
    ``pos`` is where the record starts, and ``part`` tells apart records that
    only a carriage return separates; those after the first may start
    ``further`` lines down.

    Whether a line starts inside a quoted field depends on all lines before
    it.  That is found in chunks of positions first and then carried from
    chunk to chunk, so no task reads a whole file.
    """
    chunk = ["file_name", "chunk"]
    own = lines.select(
        "file_name", F.floor(F.col("pos") / CHUNK).alias("chunk"), "pos", "line",
        F.col("line").rlike(_ENDS_OPEN).alias("opens"), F.concat(F.lit('"'), "line").rlike(_ENDS_OPEN).alias("stays"),
    )
    in_chunk = stage(_through(own, chunk, "pos"), "quoted-lines")
    chunks = _through(in_chunk.groupBy(*chunk).agg(*[F.max_by(c, "pos").alias(c) for c in ("opens", "stays")]), ["file_name"], "chunk")
    by_chunk, by_pos = Window.partitionBy("file_name").orderBy("chunk"), Window.partitionBy(*chunk).orderBy("pos")
    begins = chunks.select(*chunk, F.lag("opens", 1, False).over(by_chunk).alias("begins_open"))

    is_open = F.when(F.col("begins_open"), F.col("stays")).otherwise(F.col("opens"))
    known = in_chunk.join(begins, chunk).withColumn("inside", F.coalesce(F.lag(is_open).over(by_pos), "begins_open"))
    started = stage(known.select(*chunk, "pos", "line", F.last(F.when(~F.col("inside"), F.col("pos")), ignorenulls=True).over(by_pos).alias("start")), "record-starts")
    earlier = F.last("start", ignorenulls=True).over(by_chunk.rowsBetween(Window.unboundedPreceding, -1))
    carried = started.groupBy(*chunk).agg(F.max("start").alias("start")).select(*chunk, earlier.alias("carried"))

    texts = (
        started.join(carried, chunk)
        .groupBy("file_name", F.coalesce("start", "carried").alias("pos"))
        .agg(F.array_sort(F.collect_list(F.struct("pos", "line"))).alias("lines"))
        .select("file_name", "pos", F.concat(F.lit("\r"), F.array_join(F.col("lines.line"), "\n")).alias("text"))
    )
    found = F.regexp_extract_all("text", F.lit(_RECORD), 0)
    # A carriage return before the line feed ends the same record.
    ended = (F.size("found") > 1) & (F.element_at("found", -1) == "\r")
    records = texts.select("file_name", "pos", found.alias("found")).withColumn(
        "found", F.when(ended, F.slice("found", 1, F.size("found") - 1)).otherwise(F.col("found"))
    )
    above = F.transform("found", lambda r, i: F.when(i > 0, F.regexp_count(F.array_join(F.slice("found", F.lit(1), i), ""), F.lit("\n"))).otherwise(0))
    exploded = records.select("file_name", "pos", F.posexplode(F.arrays_zip(above.alias("further"), F.col("found").alias("record"))).alias("part", "at"))
    return exploded.select("file_name", "pos", "part", F.col("at.further").cast("int").alias("further"), F.substring("at.record", 2, 1 << 30).alias("record"))


def read_export_records(spark, paths) -> DataFrame:
    """Raw CSV files as whole records: file_name, record_no, line_no, line.

    ``record_no`` counts the records of a file from 1; ``line_no`` is the line
    on which the record starts, counted by line feeds only.  A byte-order mark
    at the start of a file is dropped.  Quoted fields may hold line breaks, and
    large files are still read in many tasks.
    """
    lines = drop_leading_bom(read_export_files(spark, paths, line_sep="\n")).withColumnRenamed("line_no", "pos")
    rows, _ = numbered(whole_records(lines), [F.col("file_name"), F.col("pos"), F.col("part")])
    rows = rows.select("row.*", "number")
    firsts = rows.groupBy("file_name").agg(F.min("number").alias("first"))
    return rows.join(firsts, "file_name").select(
        "file_name", (F.col("number") - F.col("first") + 1).alias("record_no"), (F.col("pos") + F.col("further")).alias("line_no"), F.col("record").alias("line")
    )


def read_export_files(spark, paths, line_sep: str | None = None) -> DataFrame:
    """Raw export files as lines: ``file_name`` (base name), ``line_no`` (1-based), ``line``.

    Files are read with the text source, so large files are split across
    tasks and blank lines are kept.  Line numbers come without a window per
    file (which would put a large file in one task): rows are counted per
    file split, the counts of a file's earlier splits are summed, and each
    row adds its position within its split.  Rows of one split are read in
    order by one task, so ``monotonically_increasing_id`` numbers them
    consecutively.
    """
    reader = spark.read.format("text")
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    raw = reader.load(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_tag"),
    )
    splits = raw.groupBy("file_path", "block_start").agg(
        F.count("*").alias("rows"), F.min("row_tag").alias("first_tag")
    )
    earlier = F.sum("rows").over(
        Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = splits.select("file_path", "block_start", "first_tag", F.coalesce(earlier, F.lit(0)).alias("offset"))
    # One row per file split: small next to the lines, and joined by the
    # planner's size rule (broadcast while it is small).
    numbered = raw.join(offsets, ["file_path", "block_start"])
    return numbered.select(
        F.element_at(F.split("file_path", "/"), -1).alias("file_name"),
        (F.col("offset") + F.col("row_tag") - F.col("first_tag") + 1).alias("line_no"),
        "line",
    )
