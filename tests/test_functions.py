"""Column functions against hand-made cases, including odd and invalid text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headcount.functions.datetimes import with_iso_datetime
from headcount.plans.report_sql import parsed_datetimes
from headcount.functions.numbers import parse_integer_text
from headcount.functions.text import csv_fields, is_blank

# Made-up values for these tests, deliberately including malformed text.
INTEGERS = {
    "7": 7, " 7 ": 7, "+7": 7, "-7": -7, "007": 7, "1_000": 1000, "2147483648": 2147483648,
    "\t12　": 12, "-0": 0, "9223372036854775807": 9223372036854775807,
    "7.0": None, "1e3": None, "x": None, "_1": None, "1__0": None, "1_": None, "0x1F": None,
    "9223372036854775808": None, "７": None, "": None, "+": None, "1 2": None, None: None,
}

DATETIMES = {
    "2021-07-27T16:02:08Z": dt.datetime(2021, 7, 27, 16, 2, 8),
    "2021-07-27": dt.datetime(2021, 7, 27),
    "2021-07-27 16:02": dt.datetime(2021, 7, 27, 16, 2),
    "2021-07-27T16": dt.datetime(2021, 7, 27, 16),
    "20210727T160208Z": dt.datetime(2021, 7, 27, 16, 2, 8),
    "2021-W30-2": dt.datetime(2021, 7, 27),
    "2021W302": dt.datetime(2021, 7, 27),
    "2021-W30": dt.datetime(2021, 7, 26),
    "2020-W53-1": dt.datetime(2020, 12, 28),
    "2021-07-27T16:02:08+0530": dt.datetime(2021, 7, 27, 10, 32, 8),
    "2021-07-27T16:02:08-05:00": dt.datetime(2021, 7, 27, 21, 2, 8),
    "2021-07-27T16:02:08,5": dt.datetime(2021, 7, 27, 16, 2, 8, 500000),
    "2021-07-27T16:02:08.1234567": dt.datetime(2021, 7, 27, 16, 2, 8, 123456),
    "2021-07-27X16:02:08": dt.datetime(2021, 7, 27, 16, 2, 8),
    "2021-07-27T1602": dt.datetime(2021, 7, 27, 16, 2),
    "2021-12-31T23:30:00-05:00": dt.datetime(2022, 1, 1, 4, 30),
    "2021-07-27Z": dt.datetime(2021, 7, 27),
    "2021-07-27T16:02:08+05:30:00.000000": dt.datetime(2021, 7, 27, 10, 32, 8),
    "0001-01-01": dt.datetime(1, 1, 1),
    "2021": None, "2021-07": None, "2021-7-4": None, " 2021-07-27 ": None, "2021-02-30": None,
    "2021-W53-1": None, "2021-W30-8": None, "2021-W00-1": None, "0000-01-01": None, "16:02:08": None,
    "2021-07-27T24:00:00": None, "2021-07-27T16:02:60": None, "2021-07-27T16:60": None,
    "2021-07-27T16:02:08 UTC": None, "27/07/2021": None, "": None, "2021-07-27T16:02:08+24:00": None,
    "2021-07-27t16:02:08z": None, "2021-07-27T16:02:08.": None, "2021-07-27T16:0208": None, None: None,
    "2021-07-27T16.5": dt.datetime(2021, 7, 27, 16, 0, 0, 500000),
    "2021-07-27T16:02,25": dt.datetime(2021, 7, 27, 16, 2, 0, 250000),
    "2021-07-27T1602,5": dt.datetime(2021, 7, 27, 16, 2, 0, 500000),
    "2021-07-27T16:02:08+053000": dt.datetime(2021, 7, 27, 10, 32, 8),
    "2021-07-27T16:02:08-05:30:10": dt.datetime(2021, 7, 27, 21, 32, 18),
    "2021-07-27T16:02:08+05:30:00.5": dt.datetime(2021, 7, 27, 10, 32, 7, 500000),
}

BLANKS = {"": True, " ": True, "\t": True, " ": True, "　": True, "\x1c": True, None: True,
          "0": False, " a ": False, "​": False}

CSV = {
    "": [], "   ": ["   "], "a,,b": ["a", "", "b"], 'a,"b,c",d': ["a", "b,c", "d"], '"x""y",2': ['x"y', "2"],
    'ab"c,d': ['ab"c', "d"], '"unterminated,x': ["unterminated,x"], ",a": ["", "a"], "a,": ["a", ""],
    '"a"b"c,d': ['ab"c', "d"], "﻿36,  ": ["﻿36", "  "],
}


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_integer_text(spark):
    df = _one_col(spark, list(INTEGERS)).select("v", parse_integer_text(F.col("v")).alias("n"))
    got = {r.v: r.n for r in df.collect()}
    assert got == INTEGERS


def test_iso_datetime(spark):
    df = with_iso_datetime(_one_col(spark, list(DATETIMES)), "v", utc="utc")
    got = {r.v: r.utc for r in df.collect()}
    assert got == DATETIMES


def test_local_time_keeps_wall_clock(spark):
    df = with_iso_datetime(_one_col(spark, ["2021-12-31T23:30:00-05:00", "2021-01-01T01:00:00+0300"]), "v", local="loc")
    assert [r.loc for r in df.orderBy("v").collect()] == [dt.datetime(2021, 1, 1, 1), dt.datetime(2021, 12, 31, 23, 30)]


def test_session_time_zone_does_not_matter(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = with_iso_datetime(_one_col(spark, ["2021-07-27T16:02:08+0530"]), "v", utc="utc")
        assert df.first().utc == dt.datetime(2021, 7, 27, 10, 32, 8)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_blank(spark):
    df = _one_col(spark, list(BLANKS)).select("v", is_blank(F.col("v")).alias("b"))
    assert {r.v: r.b for r in df.collect()} == BLANKS


def test_csv_fields(spark):
    df = _one_col(spark, list(CSV), "line").select("line", csv_fields(F.col("line")).alias("f"))
    assert {r.line: list(r.f) for r in df.collect()} == CSV


@pytest.mark.parametrize("text", ["2021-07-27T16:02:08.5+01:00", "20211231T235959-0001"])
def test_filter_on_parsed_column_keeps_plan_small(spark, text):
    df = with_iso_datetime(_one_col(spark, [text]), "v", utc="utc").where(F.col("utc").isNotNull())
    assert df.count() == 1


def test_fields_and_integers_of_any_length(spark):
    # Made-up lines, far longer than any stack would hold if fields were matched with backtracking.
    long = "x" * 200_000
    lines = {f'1,"{long},",2': ["1", f"{long},", "2"], f'1,"{long}': ["1", long], '"' + '""' * 60_000 + '",2': ['"' * 60_000, "2"]}
    df = _one_col(spark, list(lines), "line").select("line", csv_fields(F.col("line")).alias("f"))
    assert {r.line: list(r.f) for r in df.collect()} == lines
    number = "1" + "_1" * 8_000
    assert _one_col(spark, [number]).select(parse_integer_text(F.col("v")).alias("n")).first().n is None


def test_iso_datetime_in_sql_reads_alike():
    import duckdb

    rows = [v for v in DATETIMES if v is not None]
    con = duckdb.connect()
    con.execute("CREATE TABLE texts (v VARCHAR)")
    con.executemany("INSERT INTO texts VALUES (?)", [(v,) for v in rows])
    found = con.execute(f"WITH {parsed_datetimes('p', 'texts', 'v', 'v').strip()} SELECT v, utc_at FROM p").fetchall()
    assert dict(found) == {v: DATETIMES[v] for v in rows}
