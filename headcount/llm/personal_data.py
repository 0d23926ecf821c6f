"""Mail addresses, IP addresses, card numbers and phone numbers in texts.

Two readers work together.  Plain patterns find what is written in the usual
way.  What they cannot tell, such as numbers that stand next to each other,
national phone numbers, or addresses disguised with "at" and "dot", is decided
by a semi-Markov conditional random field.  It cuts a stretch of numbers or
words into segments and scores each segment as a whole: how many digits it
has, how they are grouped, whether the check digit fits.  The best way to cut
the stretch is found by dynamic programming over segments of bounded length,
so boundaries and kinds are chosen together.

The field is trained on stretches written by ``examples``; no text of the
corpus is used, so every run scores alike.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.llm.batches import limit_batches
from headcount.sources.folder import read_dataset

KINDS = ("email", "ip", "card", "phone")
LONGEST = 7  # units of a segment
EXAMPLES, ROUNDS = 600, 120  # stretches and steps of the training

# Plain patterns ------------------------------------------------------------------

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9]){13,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def check_digit_fits(digits: str) -> bool:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (a place in ``KINDS``) and end of what is written in the usual way, in this order."""
    spans = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m.group().split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m.group())
        if len(digits) < 20 and check_digit_fits(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return sorted(spans)


# Stretches and their segments -------------------------------------------------------

_DOT = r"(?:[ ]dot[ ]|[ ]?[\[({](?:dot|\.)[\])}][ ]?|[ ]\.[ ])"
_AT = r"(?:[ ](?:at|@)[ ]|[ ]?[\[({][ ]?(?:at|@)[ ]?[\])}][ ]?)"
_GAP = rf"(?:{_DOT}|[ ]?[-./()]{{1,2}}[ ]?|[ ]{{1,2}})"
_NUMBERS = re.compile(rf"(?<![\w.,@+(-])[+(]{{0,2}}[0-9]++(?:{_GAP}[0-9]++)*+(?![\w@])")
_ADDRESS = re.compile(rf"(?<![\w.-])[\w-]++(?:(?:{_DOT}|[. ])[\w-]++){{0,3}}?{_AT}[\w-]++(?:(?:{_DOT}|\.)[\w-]++)+", re.IGNORECASE)
_MAYBE_ADDRESS = re.compile(rf"[\[({{][ ]?(?:at|@)[ ]?[\])}}]|[ ](?:at|@)[ ][\w-]++(?:{_DOT})", re.IGNORECASE)
_UNIT = re.compile(r"[\w-]+")
_NUMBER = re.compile(r"[0-9]+")
#: Words that announce a number of each kind.
CUES = {
    "phone": "phone tel telephone mobile call fax telefon handy teléfono móvil téléphone".split(),
    "card": "card visa mastercard credit karte kreditkarte tarjeta carte".split(),
    "ip": "ip host server address".split(),
}
_BEFORE = re.compile(r"(\w+)[ .:#]{0,3}\Z")


class Stretch(NamedTuple):
    """Numbers or words near each other: units with the signs before each, and the word before all."""

    units: list[tuple[int, int]]
    texts: list[str]
    gaps: list[str]  # before each unit; the last one stands behind the stretch
    cue: str


def _stretch(text: str, start: int, end: int, unit: re.Pattern) -> Stretch:
    units = [m.span() for m in unit.finditer(text, start, end)]
    if unit is _UNIT:  # the words of a disguised sign are no units
        units = [u for u in units if text[u[0] : u[1]].lower() not in ("at", "dot")]
    edges = [start] + [e for _, e in units]
    gaps = [text[a:b].lower() for a, (b, _) in zip(edges, units)] + [text[edges[-1] : end].lower()]
    cue = _BEFORE.search(text, max(0, start - 24), start)
    return Stretch(units, [text[a:b] for a, b in units], gaps, cue.group(1).lower() if cue else "")


def stretches(text: str, taken: list[tuple[int, int, int]]) -> Iterator[Stretch]:
    """What the field has to cut: outside the spans already taken, with enough digits or a disguised sign."""
    bounds = sorted((a, b) for a, _, b in taken)

    def free(start: int, end: int) -> Iterator[tuple[int, int]]:
        for a, b in bounds:
            if b > start and a < end:
                if a > start:
                    yield start, a
                start = b
        if start < end:
            yield start, end

    for m in _NUMBERS.finditer(text):
        if m.end() - m.start() >= 7:
            for start, end in free(m.start(), m.end()):
                if sum(map(str.isdigit, text[start:end])) >= 4:
                    yield _stretch(text, start, end, _NUMBER)
    if _MAYBE_ADDRESS.search(text):
        for m in _ADDRESS.finditer(text):
            for start, end in free(m.start(), m.end()):
                yield _stretch(text, start, end, _UNIT)


FEATURES = (
    "always", "7 digits", "8-9 digits", "10 digits", "11-12 digits", "13 digits", "14-15 digits", "16 digits", "17-19 digits", "other digits",
    "1 group", "2 groups", "3 groups", "4 groups", "more groups", "card with a fitting check digit", "no card of its length", "grouped like a card", "grouped like a phone",
    "four bytes with dots", "like a date", "one kind of gap", "starts with a plus or 00", "starts in brackets", "phone cue", "card cue", "ip cue",
    "cut at a tight gap", "words", "one at", "disguised at", "dots after at", "plain space among words",
)


def _is_dot(gap: str) -> bool:
    return "." in gap or "dot" in gap


def _is_at(gap: str) -> bool:
    return "@" in gap or "at" in gap


def describe(s: Stretch, first: int, end: int) -> list[float]:
    """The features of the segment of units ``first`` to ``end``."""
    units, gaps = s.texts[first:end], s.gaps[first + 1 : end]
    number = "".join(units)
    tight = [g for g in (s.gaps[first] if first else "", s.gaps[end] if end < len(s.texts) else "") if g and not g.isspace()]
    before = s.gaps[first]
    if not number.isdigit():
        ats = [i for i, g in enumerate(gaps) if _is_at(g)]
        one = len(ats) == 1
        dots = one and len(gaps) > ats[0] + 1 and all(_is_dot(g) for g in gaps[ats[0] + 1 :])
        on = {27: bool(tight), 28: True, 29: one, 30: one and len(gaps[ats[0]].strip()) > 2, 31: dots, 32: any(g.isspace() for g in gaps)}
    else:
        n, k, sizes = len(number), len(units), [len(u) for u in units]
        size = 1 if n == 7 else 2 if n in (8, 9) else 3 if n == 10 else 4 if n in (11, 12) else 5 if n == 13 else 6 if n in (14, 15) else 7 if n == 16 else 8 if 17 <= n <= 19 else 9
        like_card = sizes in ([4, 4, 4, 4], [4, 6, 5], [n])
        fits = like_card and 14 <= n <= 19 and check_digit_fits(number)
        four = k == 4 and all(len(u) < 4 and int(u) < 256 for u in units) and all(map(_is_dot, gaps))
        cue = first == 0 and s.cue
        on = {
            size: True, 9 + min(k, 5): True, 15: fits, 16: 14 <= n <= 19 and not fits,
            17: like_card, 18: k > 2 and sizes[-3:] == [3, 3, 4] and sum(sizes[:-3]) < 4,
            19: four, 20: k == 3 and sorted(sizes) in ([1, 1, 4], [1, 2, 4], [2, 2, 4]), 21: len({g.strip() for g in gaps}) == 1,
            22: before.lstrip(" (").startswith("+") or number.startswith("00"), 23: "(" in before,
            24: cue in CUES["phone"], 25: cue in CUES["card"], 26: cue in CUES["ip"], 27: bool([g for g in tight if "(" not in g and "+" not in g]),
        }
    row = [0.0] * len(FEATURES)
    row[0] = 1.0
    for i, value in on.items():
        row[i] = float(value)
    return row


def segments(s: Stretch) -> tuple[list[tuple[int, int]], np.ndarray]:
    """All segments that can be personal data, by first unit, and their features."""
    total = np.cumsum([0] + [len(t) for t in s.texts])
    numeric = all(t.isdigit() for t in s.texts)
    found = []
    for first in range(len(s.texts)):
        for end in range(first + 1, min(first + LONGEST, len(s.texts)) + 1):
            size = total[end] - total[first]
            if numeric and size > 19:
                break
            if not numeric or size >= 7 or (end - first == 4 and size >= 4):
                found.append((first, end))
    return found, np.array([describe(s, *x) for x in found]).reshape(len(found), len(FEATURES))


def best_cut(n_units: int, cuts: list[tuple[int, int]], scores: np.ndarray) -> list[tuple[int, int, int]]:
    """First unit, end and kind of the segments that together score best; units outside score nothing."""
    best, back = [0.0] * (n_units + 1), [None] * (n_units + 1)
    into: dict[int, list[int]] = {}
    for i, (_, end) in enumerate(cuts):
        into.setdefault(end, []).append(i)
    for end in range(1, n_units + 1):
        best[end] = best[end - 1]
        for i in into.get(end, ()):
            kind = int(scores[i].argmax())
            score = best[cuts[i][0]] + float(scores[i][kind])
            if score > best[end]:
                best[end], back[end] = score, (cuts[i][0], end, kind)
    found, at = [], n_units
    while at > 0:
        if back[at]:
            found.append(back[at])
            at = back[at][0]
        else:
            at -= 1
    return found[::-1]


# Training ----------------------------------------------------------------------


def _card(r: random.Random, fits: bool = True) -> str:
    body = str(r.choice([34, 4, 5, 51, 6])) + "".join(r.choices("0123456789", k=20))
    body = body[: 14 if body.startswith("34") else 15]
    return next(body + d for d in r.sample("0123456789", 10) if check_digit_fits(body + d) == fits)


def _grouped(digits: str, sizes: tuple[int, ...], gap: str) -> str:
    ends = np.cumsum(sizes)
    return gap.join(digits[e - n : e] for e, n in zip(ends, sizes))


def examples(seed: int, count: int) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """Made-up stretches in made-up texts, with start, kind and end of the personal data in them."""
    r = random.Random(seed)
    number = lambda k: "".join(r.choices("0123456789", k=k))
    word = lambda: "".join(r.choices("abcdefghilmnorstu", k=r.randint(3, 9)))

    def item() -> tuple[str, int | None, str]:
        what = r.randrange(16)
        gap = r.choice([" ", "-", ".", " - "])
        if what < 3:
            area, rest = number(3), _grouped(number(7), (3, 4), r.choice("- ."))
            forms = (f"({area}) {rest}", f"+{r.randint(1, 99)} ({area}) {rest}", f"+{r.randint(1, 99)} {area} {rest}", area + gap + _grouped(number(7), (3, 4), gap), f"00{r.randint(10, 99)} {area} {number(7)}")
            return r.choice(forms), 3, ""
        if what == 3:
            return number(r.randint(8, 11)), 3, r.choice(CUES["phone"])
        if what < 7:
            card = _card(r)
            return (card if r.random() < 0.6 else _grouped(card, (4, 4, 4, 4) if len(card) == 16 else (4, 6, 5), gap)), 2, r.choice(["", "", *CUES["card"]])
        if what == 7:
            return r.choice([" . ", "[.]", " dot ", "(.)"]).join(str(r.randrange(256)) for _ in range(4)), 1, r.choice(["", *CUES["ip"]])
        if what < 10:
            dot, at = r.choice([" dot ", "[.]", " [dot] ", "(dot)"]), r.choice([" at ", "[at]", " (at) ", " [at] ", "{@}"])
            return dot.join(word() for _ in range(r.randint(1, 2))) + at + word() + (dot if at == " at " else r.choice([dot, "."])) + r.choice(["com", "org", "net", "de"]), 0, ""
        others = (
            number(r.randint(7, 13)), _card(r, fits=False), _grouped(_card(r, fits=False), (4, 4, 4, 4), gap), f"{r.randint(1990, 2030)}-{r.randint(10, 12)}-{r.randint(10, 28)}",
            f"{r.randint(1, 28)}.{r.randint(1, 12)}.{r.randint(1990, 2030)}", f"978-{r.randrange(10)}-{number(2)}-{number(6)}-{number(1)}", f"{r.randint(1990, 2010)}-{r.randint(2011, 2030)}",
            " ".join(str(r.randrange(100)) for _ in range(r.randint(4, 12))), ".".join(number(3) for _ in range(r.randint(3, 5))), " dot ".join(str(r.randint(256, 999)) for _ in range(4)),
            f"{word()} {word()} [at] {word()}",
        )
        return r.choice(others), None, r.choice(["", "", "number", "order"])

    for _ in range(count):
        text, spans = word(), []
        for i in range(r.choice([1, 1, 2, 3])):
            value, kind, cue = item()
            text += (f" {cue}" if cue else "") + (" " if cue or i == 0 or kind != 0 else f" {word()}, ")
            if kind is not None:
                spans.append((len(text), kind, len(text) + len(value)))
            text += value
            if kind == 0:
                text += ","
        yield f"{text} {word()}", spans


def _gold(s: Stretch, spans: list[tuple[int, int, int]]) -> dict[tuple[int, int], int]:
    """The segments of a stretch that are personal data."""
    gold = {}
    for start, kind, end in spans:
        inside = [i for i, (a, b) in enumerate(s.units) if a >= start and b <= end]
        if inside:
            gold[inside[0], inside[-1] + 1] = kind
    return gold


def _likelihood_gradient(n_units: int, cuts: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """How probable each segment is with each kind, over all ways to cut the stretch."""
    weight = np.exp(scores)
    whole = weight.sum(axis=1)
    left, right = np.zeros(n_units + 1), np.zeros(n_units + 1)
    left[0] = right[n_units] = 1
    starts: dict[int, list[int]] = {}
    ends: dict[int, list[int]] = {}
    for i, (first, end) in enumerate(cuts):
        starts.setdefault(first, []).append(i)
        ends.setdefault(end, []).append(i)
    for at in range(1, n_units + 1):
        left[at] = left[at - 1] + sum(left[cuts[i][0]] * whole[i] for i in ends.get(at, ()))
    for at in range(n_units - 1, -1, -1):
        right[at] = right[at + 1] + sum(right[cuts[i][1]] * whole[i] for i in starts.get(at, ()))
    around = np.array([left[first] * right[end] for first, end in cuts]) / left[n_units]
    return weight * around[:, None]


@lru_cache(maxsize=1)
def trained_weights() -> np.ndarray:
    """Weights (features x kinds) that make the cuts of the examples most probable."""
    data = []
    for text, spans in examples(1, EXAMPLES):
        for s in stretches(text, []):
            cuts, features = segments(s)
            if len(cuts):
                gold = np.zeros((len(cuts), len(KINDS)))
                for cut, kind in _gold(s, spans).items():
                    if cut in cuts:
                        gold[cuts.index(cut), kind] = 1
                data.append((len(s.units), cuts, features, gold))
    everything, gold = np.concatenate([d[2] for d in data]), np.concatenate([d[3] for d in data])
    ends = np.cumsum([len(d[1]) for d in data])
    weights = np.zeros((len(FEATURES), len(KINDS)))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, ROUNDS + 1):
        scores = (everything @ weights).clip(-30, 30)
        expected = np.concatenate([_likelihood_gradient(n, cuts, part) for (n, cuts, _, _), part in zip(data, np.split(scores, ends[:-1]))])
        slope = everything.T @ (gold - expected) / len(data) - 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


# Texts -------------------------------------------------------------------------


def disguised_spans(text: str, taken: list[tuple[int, int, int]], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, kind and end of what the field finds outside the spans already taken."""
    found = []
    for s in stretches(text, taken):
        cuts, features = segments(s)
        scores = features @ weights
        if (scores > 0).any():
            for first, end, kind in best_cut(len(s.units), cuts, scores):
                gap = s.gaps[first].lstrip()  # the sign or bracket that opens a phone number belongs to it
                found.append((s.units[first][0] - (len(gap) if kind == 3 and set(gap) <= {"+", "("} else 0), kind, s.units[end - 1][1]))
    return found


def _listed(spans: list[tuple[int, int, int]]) -> list[tuple[int, str, int]]:
    return [(start, KINDS[kind], end) for start, kind, end in sorted(spans)]


def _search(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
        for batch in batches:
            rows = []
            for text in (x.as_py() or "" for x in batch.column("text")):
                plain = plain_spans(text)
                rows.append((plain, disguised_spans(text, plain, weights)))
            columns = [[[dict(zip(("start", "kind", "end"), s)) for s in _listed(spans)] for spans in column] for column in ([p for p, _ in rows], [p + d for p, d in rows])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, span) for c in columns]], names=["doc_id", "plain", "spans"])

    return run


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``plain`` and ``spans`` (start, kind, end) for every row of ``docs``.

    Places are code points of the whole text, the end exclusive; spans are in
    order of start, then kind.  ``plain`` holds those found by pattern and
    ``spans`` all of them.  Spans that the field adds overlap no other; those
    found by pattern may, as some numbers can be read in two ways.  A null or
    empty text has none; repeated rows give repeated results; columns other
    than ``doc_id`` and ``text`` are ignored; an empty table gives an empty
    result.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<start:long,kind:string,end:long>>"
    return rows.mapInArrow(_search(trained_weights()), f"doc_id {kind}, plain {spans}, spans {spans}")


def personal_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = personal_data(read_dataset(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("plain").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
