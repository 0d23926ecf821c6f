"""Picking documents by a list of ids without moving the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from headcount.operators.listed import mark_listed_rows
from headcount.session import stage


def mark_listed(docs: DataFrame, ids: DataFrame, mark: str) -> DataFrame:
    """``docs`` with a column ``mark``: true for every row whose ``doc_id`` is in ``ids``, and for a few others."""
    ids = stage(ids.select("doc_id").distinct(), "ids")
    return mark_listed_rows(docs, ids, ["doc_id"], mark, ids.count())


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``doc_id`` is not in ``ids``; null ids stay."""
    marked = mark_listed(docs, ids, "__listed")
    rest = marked.filter("__listed").join(ids.select("doc_id"), "doc_id", "left_anti")
    return marked.filter("not __listed").select(*docs.columns).union(rest.select(*docs.columns))
