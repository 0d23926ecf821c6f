"""Finding benchmark questions in a corpus, also with their numbers, names and units changed.

Texts are read as templates: numbers, names and units become placeholders of
their kind.  Windows of template words are matched by hash, so a question
whose values were replaced still matches.  A value of the question should have
become the same value everywhere; windows in which it became another do not
count, unless they are verbatim.  Questions that are short or consist mostly of
values have no template to speak of; their own words are matched.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.llm.batches import limit_batches
from headcount.llm.id_filter import without_ids
from headcount.llm.words import IS_SPACE, segment_hashes, window_hashes, word_bounds
from headcount.session import stage
from headcount.sources.folder import read_dataset

WIDTH = 8  # template words in a window
SHARE = 0.5  # share of a question's windows that a document must hold near each other
TEMPLATE, VERBATIM = 0, 1  # readings of a text
JOINED = 1 << 17  # bytes of short texts read together
BETWEEN = b"\n.\n"  # ends a sentence, so that no value runs on into the next text
CELLS = 1 << 22  # size of the table that tells which windows can match at all

#: Units of measure, time and money that may follow a number.
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yard yards mile miles g kg mg lb lbs oz ton tons l ml litre litres liter liters gallon gallons "
    "s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "usd eur gbp dollar dollars cent cents euro euros pound pounds mph kmh hz w kw v a percent degrees".split()
)
#: English words for numbers; those from twenty-one to ninety-nine are made from the tens and ones.
ONES = "one two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
NUMBER_WORDS = [*ONES, *TEENS, *TENS, "hundred", "thousand", "million", "billion", *[ten + one for ten in TENS for one in ONES]]
NUMBER, NAME = segment_hashes(np.frombuffer(b"<number><name>", np.uint8), np.array([8, 6]))
UNIT_HASHES, NUMBER_HASHES = (segment_hashes(np.frombuffer("".join(words).encode(), np.uint8), np.array([len(w) for w in words])) for words in (sorted(UNITS), NUMBER_WORDS))
#: Whether a character is a capital, for those of one or two bytes: Latin, Greek, Cyrillic and Armenian.
CAPITALS = np.array([chr(c).isupper() for c in range(0x800)])


def _bytes(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


SIGNS = _bytes(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
STOPS, QUOTES = _bytes(b".!?:"), _bytes(b"\"')]")
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
SPELLED = np.zeros(1 << 16, dtype=bool)  # low bits of the number words' hashes: a quick first look
SPELLED[NUMBER_HASHES & np.uint64(0xFFFF)] = True


class Words(NamedTuple):
    """The words of a text, or of its template, one array entry for each."""

    starts: np.ndarray
    ends: np.ndarray
    places: np.ndarray  # number of the word in the text
    hashes: np.ndarray
    is_slot: np.ndarray  # whether it is a placeholder
    is_opening: np.ndarray  # whether it is a capitalised word at the start of a sentence or line, or holds one


def text_words(text: bytes) -> tuple[Words, np.ndarray, np.ndarray]:
    """A text's words, the kind of value each may be (0 for none), and whether a sign parts it from the word before.

    Punctuation and the case of A-Z do not count.  A word that starts with a
    digit or spells a number is one, and so is a unit after it; other words with
    a capital are names, though at the start of a sentence or line they need not be.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_bounds(data)
    kept = ~(SIGNS | IS_SPACE)[data]
    before = np.concatenate([[0], np.cumsum(kept)])
    full = np.flatnonzero(before[ends] > before[starts])
    if not len(full):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, none.astype(np.uint64), none > 0, none > 0), none.astype(np.uint64), none > 0
    last, second = data[ends - 1], data[np.maximum(ends - 2, 0)]
    opens = np.append(True, (STOPS[last] | (QUOTES[last] & STOPS[second]))[:-1])
    after_break = np.searchsorted(starts, np.flatnonzero(data == 10))
    opens[after_break[after_break < len(starts)]] = True
    starts, ends, opens = starts[full], ends[full], opens[full]
    hashes = segment_hashes(LOWER[data[kept]], before[ends] - before[starts])
    first = np.flatnonzero(kept)[before[starts]]
    lead, follow = data[first], data[np.minimum(first + 1, len(data) - 1)]
    apart = ~kept[starts] | np.append(True, ~kept[ends[:-1] - 1] | (np.diff(full) > 1))
    in_digits = (lead >= 48) & (lead <= 57)
    spelled = SPELLED[hashes & np.uint64(0xFFFF)]
    if spelled.any():
        spelled[spelled] = np.isin(hashes[spelled], NUMBER_HASHES)
    is_number = in_digits | spelled
    of_two = (lead >= 194) & (lead < 224)  # first bytes of characters of two bytes
    is_capital = CAPITALS[np.where(of_two, (lead & 31).astype(np.int64) << 6 | (follow & 63), np.where(lead < 128, lead, 0))]
    end = data[ends - 1]
    is_unit = np.append(False, (spelled | in_digits & (end >= 48) & (end <= 57))[:-1]) & ~apart  # not after 12kg
    if is_unit.any():
        is_unit[is_unit] = np.isin(hashes[is_unit], UNIT_HASHES)
    kinds = np.where(is_number | is_unit, NUMBER, np.where(is_capital, NAME, np.uint64(0)))
    return Words(starts, ends, np.arange(len(full)), hashes, np.zeros(len(full), dtype=bool), opens & (kinds == NAME)), kinds, apart


def template(words: Words, kinds: np.ndarray, apart: np.ndarray) -> Words:
    """The words with a placeholder for each value; words of one kind in a row, as in New York or 12 kg, are one value."""
    is_slot = kinds > 0
    heads = np.flatnonzero(np.append(True, ~is_slot[1:] | apart[1:] | (kinds[1:] != kinds[:-1]))[: len(kinds)])
    if not len(heads):
        return words
    hashes = np.where(is_slot, kinds, words.hashes)[heads]
    return Words(words.starts[heads], words.ends[np.append(heads[1:], len(kinds)) - 1], heads, hashes, is_slot[heads], np.logical_or.reduceat(words.is_opening, heads))


def _inside(marks: np.ndarray, width: int) -> np.ndarray:
    """How many marked words each window holds."""
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[width:] - total[:-width]


def _value(text: bytes) -> str:
    return "".join(text.decode().split()).strip(".,;:!?\"'()[]").lower()


def _cells(windows: np.ndarray) -> np.ndarray:
    return (windows % np.uint64(CELLS)).astype(np.int64)


def readings(text: bytes) -> Iterator[tuple[int, Words, np.ndarray | None]]:
    """The ways to read the text, each with marks on the words that tell it from those before.

    A capital at the start of a sentence or line may or may not make a name,
    so the template is read both ways.  The last reading is verbatim; the only
    one if the text is shorter than a window.
    """
    words, kinds, apart = text_words(text)
    if len(kinds) < WIDTH:
        yield VERBATIM, words, None
        return
    yield TEMPLATE, template(words, np.where(words.is_opening, np.uint64(0), kinds), apart), None
    if words.is_opening.any():
        names = template(words, kinds, apart)
        yield TEMPLATE, names, names.is_opening
    values = (kinds > 0) & ~words.is_opening
    if values.any():
        yield VERBATIM, words, values


def _joined(ids: list[int], texts: list[bytes], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """Texts joined until they have ``size`` bytes, with their ids and where each starts: short texts cost less together."""
    first, held = 0, 0
    for i, text in enumerate(texts, 1):
        held += len(text) + len(BETWEEN)
        if held >= size or i == len(texts):
            lengths = np.array([len(t) + len(BETWEEN) for t in texts[first:i]])
            yield np.array(ids[first:i], dtype=np.int64), np.cumsum(lengths) - lengths, BETWEEN.join(texts[first:i])
            first, held = i, 0


def _windows(key: str, widths: list[int] | None = None, possible=None):
    """Windows of each reading of a text with what stands in their placeholders.

    Without ``widths`` a text of few words is one window; with them there are
    windows of each of these widths, but only those in ``possible`` cells.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if possible is None else np.unpackbits(np.frombuffer(possible.value, np.uint8)).astype(bool)
        for batch in batches:
            numbers, slots = [], []
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for ids, begins, text in _joined(batch.column(key).to_pylist(), texts, JOINED if widths else 0):
                for reading, words, marks in readings(text):
                    if not len(words.hashes):
                        continue
                    owner = np.searchsorted(begins, words.starts, "right") - 1
                    firsts = words.places[np.minimum(np.searchsorted(words.starts, begins), len(words.starts) - 1)]
                    for width in widths or [min(WIDTH, len(words.hashes))]:
                        if len(words.hashes) < width:
                            continue
                        windows = window_hashes(words.hashes, width)
                        n_slots = _inside(words.is_slot, width)
                        use = (n_slots == 0) | (width - n_slots >= WIDTH // 2)  # the rest is form without content
                        use &= owner[width - 1 :] == owner[: len(windows)]
                        if marks is not None:
                            use &= _inside(marks, width) > 0
                        at = np.flatnonzero(use if wanted is None else use & wanted[_cells(windows)])
                        if widths and width < WIDTH:  # a few words may stand in a text very often; once is enough
                            once = np.unique(np.stack([owner[at], windows[at].view(np.int64)]), axis=1, return_index=True)[1]
                            at = at[np.union1d(once, np.flatnonzero(n_slots[at]))]
                        same = np.ones(len(at), dtype=np.int64)
                        numbers.append(np.stack([ids[owner[at]], windows[at].view(np.int64), words.places[at] - firsts[owner[at]], same * width, same * reading]))
                        for i in at.tolist():
                            slots.append([_value(text[words.starts[j] : words.ends[j]]) for j in range(i, i + width) if words.is_slot[j]])
            if slots:
                columns = dict(zip([key, "window", "place", "width", "reading"], map(pa.array, np.concatenate(numbers, axis=1))))
                yield pa.RecordBatch.from_pydict({**columns, "slots": pa.array(slots, pa.list_(pa.string()))})

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and the ``share`` of the item found, for each benchmark item in a document.

    ``docs`` needs ``doc_id``, ``benchmark`` ``item_id`` (whole numbers), both
    ``text``; other columns are ignored, and so are rows with a null in these.
    A document matches when SHARE of an item's windows stand near each other
    in it: words may be missing or added between them, up to the item's
    length.  Windows that give an item's value another value than most do
    count only if they are verbatim.  The item's own words are looked for in the
    same way, and the greater share counts.  Items of fewer than eight words
    match only verbatim and whole, wherever these words stand.  An item given
    twice counts once.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    pick = lambda rows, key: rows.select(F.col(key).cast("long").alias(key), F.col("text").cast("string").alias("text")).dropna()
    columns = "long, window long, place long, width long, reading long, slots array<string>"
    items = stage(pick(benchmark, "item_id").distinct().mapInArrow(_windows("item_id"), f"item_id {columns}"), "items")
    cells = items.select(F.expr(f"cast(pmod(window, {CELLS}) as int)").alias("cell")).distinct().toPandas()["cell"].to_numpy()
    table = np.zeros(CELLS, dtype=np.uint8)
    table[cells] = 1
    possible = spark.sparkContext.broadcast(np.packbits(table).tobytes())
    widths = sorted(r.width for r in items.select("width").distinct().collect()) or [WIDTH]

    found = pick(docs, "doc_id").mapInArrow(_windows("doc_id", widths, possible), f"doc_id {columns}").drop("width", "reading")
    # A window without placeholders belongs to the template and to the verbatim text.
    items = items.withColumn("in_template", F.when(F.col("reading") == TEMPLATE, F.col("place"))).withColumn("in_text", F.when((F.col("reading") == VERBATIM) | (F.size("slots") == 0), F.col("place")))
    sizes = items.groupBy("item_id").agg(
        F.countDistinct("in_template").alias("template_windows"), F.countDistinct("in_text").alias("text_windows"), F.max(F.col("place") + F.col("width")).alias("reach")
    )
    item = items.join(sizes, "item_id").select("item_id", "window", "template_windows", "text_windows", "reach", "in_template", "in_text", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"))
    together = stage(found.join(item, "window"), "matches")
    # Regions overlap by half, so windows shifted by up to the item's length against each other share one.
    region = F.floor((F.col("place") - F.col("item_place")) / F.col("reach"))
    together = together.withColumn("region", F.explode(F.array(region, region + 1)))
    run = ["doc_id", "item_id", "region"]
    values = together.select(*run, F.explode(F.arrays_zip("slots", "item_slots")).alias("pair")).groupBy(*run, "pair.item_slots", "pair.slots").agg(F.count("*").alias("n"))
    usual = values.groupBy(*run, "item_slots").agg(F.max_by("slots", F.struct("n", "slots")).alias("slots"))
    given = usual.groupBy(*run).agg(F.map_from_entries(F.collect_list(F.struct("item_slots", "slots"))).alias("given"))
    agrees = F.expr("slots = item_slots or forall(arrays_zip(slots, item_slots), pair -> given[pair.item_slots] = pair.slots)")
    return (
        together.join(given, run, "left")
        .filter(agrees)
        .groupBy(*run)
        .agg(F.greatest(*[F.try_divide(F.countDistinct(f"in_{x}"), F.first(f"{x}_windows")) for x in ("template", "text")]).alias("share"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("share").alias("share"))
        .filter(F.col("share") >= SHARE)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    return without_ids(docs, stage(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "contaminated"))


def benchmark_matches_query(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return benchmark_matches(read_dataset(spark, folder, "documents"), read_dataset(spark, folder, "benchmark"))
