"""Quality rules kept as a ledger: measured once, judged as often as needed.

Every rule is evaluated for every document and leaves one failure bit next to
the measurements.  A policy is a set of rules, kept as a bit mask under a
version name, so changing a policy or asking what a rule contributes reads
the narrow ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.columns import evaluate_once
from headcount.sources.folder import read_dataset

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Name of each rule, in the order of the bits, and when a document fails it.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "word_length": "word_chars > 25 * n_words",
}
BASE = ("few_words", "repeated_windows")
#: The rules of each policy version.
POLICIES = {"base": BASE, "2024-1": (*BASE, "symbols", "repeated_lines"), "2024-2": tuple(RULES)}


def rule_mask(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in set(rules))


def _repeat_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in a window of three that the text holds more than once.

    Each window becomes one number: a hash of its words above, its position
    below.  Sorting the numbers puts equal windows side by side, so a text of
    any length needs one sort and no comparison of all windows.  In long texts
    little room is left for the hash, so the windows found are compared again
    by a hash of full length.
    """
    bits = F.length(F.bin(F.size("words"))).cast("int")
    hashed = lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
    window = lambda word, i: F.call_function("shiftleft", hashed(word, i), F.col("bits")).bitwiseOR(i.cast("long"))
    docs = evaluate_once(docs.withColumn("bits", bits), {
        "windows": F.sort_array(F.when(F.size("words") > 3, F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), window))),
    })

    def repeated(name: str, key: Callable[[Column], Column]) -> Column:
        """Entries of a sorted array whose key is also that of a neighbour."""
        before = lambda i: F.get(name, F.greatest(i - 1, F.lit(0)))
        return F.filter(name, lambda x, i: (key(x) == key(F.get(name, i + 1))) | ((i > 0) & (key(x) == key(before(i)))))

    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    place = lambda x: x.bitwiseAND(low).cast("int")
    likely = repeated("windows", lambda x: F.call_function("shiftright", x, F.col("bits")))
    docs = evaluate_once(docs, {"likely": F.sort_array(F.transform(likely, lambda x: F.struct(hashed(F.get("words", place(x)), place(x)).alias("hash"), place(x).alias("place"))))})
    docs = evaluate_once(docs, {"places": F.sort_array(F.transform(repeated("likely", lambda x: x["hash"]), lambda x: x["place"]))})
    covered = F.aggregate(F.transform("places", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - x, F.lit(3)))), F.lit(0).cast("long"), lambda a, b: a + b)
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("bits", "windows", "likely", "places", "words")


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed_rules``, a bit for each of RULES.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A word is a run
    of characters other than space and the control characters 9 to 13.  A null
    or empty text has no words and fails only ``few_words``.  There is one row
    for each input row, repeated ids included.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    with_word = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    docs = evaluate_once(docs, {
        "words": F.array_remove(F.split(F.translate("text", SPACES, " " * len(SPACES)), " "), ""),
        "lines": with_word,
        "word_chars": F.length(F.translate("text", SPACES, "")).cast("long"),
        "n_symbols": (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long"),
    })
    docs = docs.select(
        "doc_id", "word_chars", "n_symbols", "n_capitals", "words",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    measured = _repeat_words(docs)
    bits = [F.when(F.expr(test), F.lit(1 << i)).otherwise(0) for i, test in enumerate(RULES.values())]
    return evaluate_once(measured, {"failed_rules": sum(bits, F.lit(0)).cast("int")})


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(rule_mask(POLICIES[policy])) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy contributes: ``failed`` documents, and ``only``
    those that would be kept without it.  One aggregation over the ledger's bits."""
    rules, mask = POLICIES[policy], rule_mask(POLICIES[policy])
    bits = ledger.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("failed")).agg(F.count("*").alias("n"))
    count = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    rows = [
        F.struct(F.lit(r).alias("rule"), count(F.col("failed").bitwiseAND(rule_mask((r,))) != 0).alias("failed"), count(F.col("failed") == rule_mask((r,))).alias("only"))
        for r in rules
    ]
    return bits.agg(F.array(*rows).alias("rules")).select(F.inline("rules"))


def quality_ledger_query(spark: SparkSession, folder: str, policy: str = "2024-2") -> DataFrame:
    """Measurements and verdict of every document under one policy."""
    return quality_ledger(read_dataset(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failed_rules").bitwiseAND(rule_mask(BASE)) != 0).alias("base_failed"), passes(policy).alias("kept"), "failed_rules",
    )
