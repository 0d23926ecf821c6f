"""Main text of made-up pages that are easily cut short, and exact token ids of odd texts."""

from __future__ import annotations

import os
import random
import time

import pytest

from headcount.llm.html_text import extract_main_text, main_text
from headcount.llm.token_files import text_encoder

MENU = "<ul>" + "".join(f"<li><a href=/{i}>Link {i}</a></li>" for i in range(6)) + "</ul>"
PARAGRAPHS = {
    "it": "Il sindaco ha detto che la nuova scuola non sarà pronta per il primo giorno di settembre e che i lavori sono in ritardo.",
    "ru": "Мы не знали, что он был в городе, и она сказала, что на улице было так холодно, как никогда за все эти годы.",
    "zh": "我们在城市的中心看到了一座新的图书馆,这是他们在去年的春天开始建造的,里面有很多的书和安静的座位。",
}


def test_links_rows_and_formulas_of_an_article_stay():
    text = "The council met on Monday and decided that the old bridge will be closed to all traffic."
    page = f"""<body><nav>{MENU}</nav><article><h1><a href=/a>Bridge to be closed</a></h1><p>{text}</p>
        <ul><li><a href=/b>Map of all detours around the old bridge for lorries and buses</a></li></ul>
        <table><tr><td>Length</td><td>120 m</td></tr></table><p>Load: <math><mi>F</mi><mo>=</mo><mn>12</mn></math> units</p></article><footer>{text}</footer></body>"""
    expected = ["Bridge to be closed", text, "Map of all detours around the old bridge for lorries and buses", "Length", "120 m", "Load: F=12 units"]
    assert main_text(page).split("\n\n") == expected


@pytest.mark.parametrize("language", PARAGRAPHS)
def test_unmarked_pages_in_other_languages(language):
    text = PARAGRAPHS[language]
    page = f"<body>{MENU}<div><p>{text}</p><p>{text[::-1][:3]}</p><p>{text}</p></div>{MENU}</body>"
    assert main_text(page).split("\n\n") == [text, text[::-1][:3].strip(), text]


def test_odd_pages_take_time_in_proportion():
    began = time.process_time()
    for page in ("<div>" * 50_000 + "x" + "</section></p>" * 50_000, "<a " * 50_000, '<a "' * 50_000 + ">", "<article>" * 20_000 + "</div>" * 20_000, "a <!-- " * 20_000):
        main_text(page)
    assert time.process_time() - began < 20


def test_odd_rows(spark):
    rows = [(1, None, "clash", 5), (2, "", "clash", 5), (2, "", "clash", 5), (None, "<article>" + "word is a word " * 100_000, "clash", 5)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, n_chars int")
    assert sorted((r.page_id or 0, r.n_chars) for r in extract_main_text(pages).collect()) == [(0, 1_499_999), (1, 0), (2, 0), (2, 0)]
    assert extract_main_text(pages.filter("page_id = 9")).collect() == []


def test_token_ids_of_all_characters():
    encoder = text_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    chance = random.Random(8)
    texts = ["".join(chance.choices([chr(c) for c in range(0x250)] + list(" \n\tabcdefgh12'"), k=chance.randrange(30))) for _ in range(8000)]
    texts += [a + chr(c) + b for c in range(0x250) for a, b in (("a", "b"), (" ", "1"), ("", ""))]
    assert [encoder.encode(t).tolist() for t in texts] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
