"""Personal data in texts.  All names, numbers and addresses here are made up for the tests."""

from __future__ import annotations

import re

import pytest

from headcount.llm.personal_data import KINDS, check_digit_fits, disguised_spans, examples, personal_data, plain_spans, trained_weights

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
ODD = [
    "", "@", "a@b", "a@b.c@d.e f.g@h.i", "x@y.z_q@r.s-t.u.", "..@a.b", "1.2.3.4.5.6.7.8", "1.2.3.999 0001.2.3.4 1.2.3.0256", "12.34.5", "+1 (555) 010-0199",
    "+12 34-5 ", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111  1111 1111 1111", "4111111111111111 4111111111111111", "+4111111111111111", "é1.1.1.1é a.b@c.d", "9" * 3000 + ".1.1.1",
    "٤111111111111111", "+1+2 345 678 901 2",
]


def _plainly(text):
    """The patterns as they are written, without regard to time."""
    keep = (
        lambda m: True,
        lambda m: all((p.lstrip("0") or "0") in map(str, range(256)) for p in m.split(".")),
        lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19 and check_digit_fits(re.sub("[^0-9]", "", m)),
        lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15,
    )
    return sorted((m.start(), kind, m.end()) for kind, p in enumerate(PATTERNS) for m in re.finditer(p, text) if keep[kind](m.group()))


def test_usual_forms_match_the_patterns():
    texts = ODD + [text for text, _ in examples(5, 1500)] + [" ".join(ODD)]
    assert [plain_spans(t) for t in texts] == [_plainly(t) for t in texts]


def test_held_out_accuracy():
    weights, right, wrong, missed = trained_weights(), 0, 0, 0
    for text, spans in examples(seed=77, count=1500):
        plain = plain_spans(text)
        found = set(plain + disguised_spans(text, plain, weights))
        right, wrong, missed = right + len(found & set(spans)), wrong + len(found - set(spans)), missed + len(set(spans) - found)
    assert right / (right + wrong) > 0.97 and right / (right + missed) > 0.97


@pytest.mark.parametrize(
    "text, expected",
    [
        ("pay 4111111111111111 4012888888881881 now", [("card", "4111111111111111"), ("card", "4012888888881881")]),
        ("ring +1 (555) 555-0100 4111111111111111 now", [("phone", "+1 (555) 555-0100"), ("card", "4111111111111111")]),
        ("jane dot roe at example dot org, or phone 555-010-0199.", [("email", "jane dot roe at example dot org"), ("phone", "555-010-0199")]),
        ("In 2019-2021 we met at noon. ISBN 978-3-12-345678-0, version 2.10.3, 1 2 3 4 5 6 7 8 9", []),
    ],
)
def test_cuts(text, expected):
    plain = plain_spans(text)
    found = sorted(plain + disguised_spans(text, plain, trained_weights()))
    assert [(KINDS[k], text[a:b]) for a, k, b in found] == expected


def test_rows(spark):
    rows = [(1, None), (2, ""), (3, "é " * 50_000 + "a@b.org"), (3, "é " * 50_000 + "a@b.org"), (None, "10.0.0.1"), (4, "7 " * 20_000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string").repartition(3)
    found = sorted(((r.doc_id or 0, [tuple(s) for s in r.spans], r.plain == r.spans) for r in personal_data(docs).collect()))
    mail = (3, [(100_000, "email", 100_007)], True)
    assert found == [(0, [(0, "ip", 8)], True), (1, [], True), (2, [], True), mail, mail, (4, [], True)]
    assert personal_data(docs.filter("doc_id = 9")).collect() == []
