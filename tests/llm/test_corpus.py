"""Corpus operators on small made-up rows, against brute-force versions, with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from headcount.llm import decontamination, html_text, jaccard_join, language_id, line_dedup, quality_classifier, quality_rules, sharding, source_mixing, token_files
from headcount.session import work_folder

SCHEMA = "doc_id long, text string, lang string, source string, component_id string, copy string"
WORDS = [f"{a}{b}" for a in "ka lo mi ne su ta re vo pi du".split() for b in "n r s t l m k p".split()]
rng = np.random.default_rng(7)


def _words(n):
    return [str(w) for w in rng.choice(WORDS, n)]


def _corpus():
    base, rows = _words(150), []
    for i in range(60):
        words = list(base)
        for at in rng.integers(0, 150, rng.integers(0, 9)):
            words[at] = _words(1)[0] + "x"
        rows.append(" ".join(words))
    rows += [" ".join(_words(int(n))) for n in rng.integers(1, 90, 60)]
    line = "a line that stands in very many of the documents here"
    rows += [f"{' '.join(_words(30))}\n{line.upper() if i % 2 else line} \n{' '.join(_words(5))}" for i in range(9)]
    rows += [None, "", " \n\t", "one", "One", "w " * 3000, "éà ß ! 中文 Σ", rows[0], rows[0]]
    rows += ["a # b\n*$%&|<>\na # b\n \na # b", f"{rows[1]}\n{rows[1]}\n{rows[2]} ###"]
    return [(i * 3 + 1, t, "xx", f"s{i % 3}" if i % 5 else None, "clash", "clash") for i, t in enumerate(rows)] + [(None, rows[0], None, None, None, None), (1, rows[0], "xx", "s1", "clash", "clash")]


ROWS = _corpus()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_links_match_all_pairs(docs, nothing):
    sets = {}
    for i, text, *_ in ROWS:
        w = (text or "").encode().lower().split()
        sets.setdefault(i, {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
    ids = [i for i in sets if i is not None]
    group = {i: i for i in ids}
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    got = jaccard_join.similar_documents(docs).collect()
    assert len(got) == len(ROWS) and len(set(group.values())) < len(ids) - 30
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group.get(r.doc_id)) for r in got)
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in ids if group[i] == i} | {None}
    assert jaccard_join.similar_documents(nothing).count() == 0


def test_mix_meets_the_weights_and_repeats(docs, nothing):
    big = docs.sparkSession.range(20_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 10 > 0, "big").alias("source"))
    mixed = source_mixing.mix_sources(big, source_mixing.source_rates(big, {"big": 1.0}, growth=2.5))
    count = mixed.count()
    assert abs(count - 50_000) < 1500 and mixed.filter("source is null").count() == 0
    assert mixed.agg(F.sum(F.xxhash64("doc_id", "copy") % 1000)).first() == mixed.agg(F.sum(F.xxhash64("doc_id", "copy") % 1000)).first()
    rates = big.sparkSession.createDataFrame([("big", 40.0), (None, 0.5)], "source string, rate double")
    counts = {r.source: r["count"] for r in source_mixing.mix_sources(big, rates).groupBy("source").count().collect()}
    assert abs(counts["big"] / 18_000 - 40) < 0.3 and abs(counts[None] / 2_000 - 0.5) < 0.08
    assert source_mixing.mix_sources(docs, source_mixing.source_rates(docs)).columns == [*[c for c in docs.columns if c != "copy"], "copy"]
    assert source_mixing.mix_sources(nothing, source_mixing.source_rates(nothing)).count() == 0


def test_shards_are_even_gapless_and_reproducible(spark, docs, nothing):
    for n in (1, 2, 3, 5, 97, 1000):
        assert sorted(r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n, 5)).collect()) == list(range(n))
    first, again = sharding.shard_rows(docs, 7).collect(), sharding.shard_rows(docs.repartition(2), 7).collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, again)) and len(first) == len(ROWS)
    slots = defaultdict(list)
    for r in first:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len({len(s) for s in slots.values()}) <= 2
    assert sharding.shard_rows(nothing, 7).count() == 0


def test_stored_tables_are_sharded_by_their_rows_positions(spark, docs, nothing):
    path = work_folder(spark, "test-shards")
    docs.withColumn("slot", F.lit("clash")).write.parquet(path)
    stored = spark.read.parquet(path)
    for rows, n in ((stored, len(ROWS)), (docs, len(ROWS)), (stored.filter("doc_id < 200"), None), (nothing, 0)):
        got = sharding.shard_files(rows, 7).collect()
        assert n is None or len(got) == n
        assert len({(r.shard, r.slot) for r in got}) == len(got)
        assert Counter(r[:6] for r in got) == Counter(r[:6] for r in rows.collect())
        if n:
            assert sorted(r.slot * 7 + r.shard for r in got) == list(range(n))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    again = sharding.shard_files(spark.read.parquet(path), 7).collect()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert Counter(again) == Counter(sharding.shard_files(stored, 7).collect())


def test_token_blocks_give_back_every_token(spark, docs, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, path = Tokenizer.from_file(file), work_folder(spark, "test-tokens")
    token_files.write_token_blocks(docs, path, file, 2, block_tokens=5_000)
    got, at = sorted(token_files.token_index(spark, path).collect(), key=lambda r: r.start), 0
    want = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [2])) for i, t, *_ in ROWS)
    assert [r.doc_id for r in got] == sorted([i for i, *_ in ROWS], key=lambda i: (i is not None, i))
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter({(i, len(t), zlib.crc32(np.array(t, "<u4").tobytes())): n for (i, t), n in want.items()})
    for r in got:
        assert r.start == at
        at += r.n_tokens
    block = token_files.TokenBlock(spark.read.parquet(path).orderBy("block").first().content)
    assert [block.doc_id(i) for i in range(len(block))] == block.doc_ids()
    assert np.array_equal(np.concatenate([block.tokens(i) for i in range(len(block))]), block.all_tokens)
    empty = work_folder(spark, "test-tokens")
    token_files.write_token_blocks(nothing, empty, file, 2)
    assert token_files.token_index(spark, empty).count() == 0


def test_offsets_can_be_read_one_by_one():
    for values in ([], [0], [0, 0, 0], [5], list(range(3000)), sorted(rng.integers(0, 10**12, 2000).tolist())):
        coded = token_files.EliasFano.of(np.array(values, dtype=np.int64))
        assert coded.values().tolist() == values and [coded[i] for i in range(len(values))] == values


def test_page_text():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav><div class="ad">the best of all and more of the rest</div>
    <article><h1>Head &amp; title</h1><p><b>The  first <a href=x>part</a> of it.<br>Next<p>Short.<div class=comments>I like the way that this is written and so on</div></article>
    <aside>the and of to in a is that it was</aside><form>the and of <input></form><footer>&copy; the firm and all of its friends</footer>"""
    assert html_text.main_text(page) == "Head & title\n\nThe first part of it. Next\n\nShort."
    plain = "<div>Menu</div><div><a href=a>the one and the other of the links in this</a></div><p>This is the text of a page that has no marks at all.</p><p>It ends.</p>"
    assert html_text.main_text(plain).endswith("This is the text of a page that has no marks at all.\n\nIt ends.")
    assert [html_text.main_text(x) for x in (None, "", "<", "<p", "<script>", "<!--")][:2] == ["", ""]


def test_page_text_in_elements_named_like_what_stands_around_it():
    text = "This is the first line of a text that was written for the readers of the page, and it goes on.\n\nThe second part of it is not as long as the first."
    body = "".join(f"<p>{p}</p>" for p in text.split("\n\n"))
    ad = "<div class=ad>the best of all and more of the rest</div>"
    for opening, closing in [
        ("<form id=page><article>", "</article></form>"), ("<form><div>", "</div></form>"), ("<div class='content has-sidebar'>", "</div>"),
        ("<div class=elementor-widget-container>", "</div>"), ("<article><div class=elementor-widget-container>", "</div></article>"), ("<div class=widget><main>", "</main></div>"),
    ]:
        assert html_text.main_text(f"<body>{ad}{opening}{body}{ad}{closing}<form>Name <input></form>") == text, opening


def test_reader_comments_marked_as_articles_are_no_page_text():
    # The comment is made up for the test.
    comment = "<p>I have read all of this and it is the best that was written on the matter, so thank you for it.</p>"
    text = "This is the text of the page and it has a few words more."
    for comments in [f"<article class=comment>{comment}</article>", f"<section id=comments><article>{comment * 3}</article></section>", f"<ol class=comment-list><li><article id=div-comment-7 class='comment-body'>{comment}</article></ol>"]:
        assert html_text.main_text(f"<article class='post comments-open'><p>{text}</p></article>{comments}") == text, comments
        assert html_text.main_text(f"<main><article><p>{text}</p>{comments}</article></main>") == text, comments


def test_rule_ledger(docs, nothing):
    ledger = quality_rules.quality_ledger(docs)
    got = ledger.collect()
    want = []
    for i, text, *_ in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen, covered = Counter(zip(words, words[1:], words[2:])), set()
        for j in range(len(words) - 2):
            if seen[tuple(words[j : j + 3])] > 1:
                covered |= {j, j + 1, j + 2}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        want.append((i, len(words), sum(map(len, words)), len(covered), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(words) < 50 or 2 * len(covered) > len(words)))
    base = quality_rules.rule_mask(quality_rules.BASE)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words, r.n_symbols, r.n_dup_lines, r.failed_rules & base > 0) for r in got) == Counter(want)
    for policy, rules in quality_rules.POLICIES.items():
        mask = quality_rules.rule_mask(rules)
        for r in quality_rules.rule_ablation(ledger, policy).collect():
            bit = quality_rules.rule_mask((r.rule,))
            assert (r.failed, r.only) == (sum(bool(x.failed_rules & bit) for x in got), sum(x.failed_rules & mask == bit for x in got))
    assert quality_rules.quality_ledger(nothing).count() == 0


def test_repeated_lines(docs, nothing):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower()
    holders = defaultdict(set)
    for i, text, *_ in ROWS:
        for line in (text or "").split("\n") if i is not None else []:
            if len(line.strip(" \t\n\x0b\x0c\r")) >= 40:
                holders[key(line)].add(i)
    want = Counter()
    for i, text, *_ in ROWS:
        lines = (text or "").split("\n")
        keep = [x for x in lines if i is None or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want[i, len(lines), len(lines) - len(keep), hashlib.md5("\n".join(keep).encode()).hexdigest()] += 1
    got = line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.md5("text"))
    assert Counter(map(tuple, got.collect())) == want and sum(k[2] for k in want) >= 8
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def _found(spark, texts, items):
    """(document number, item number) of each match."""
    rows = lambda values, key: spark.createDataFrame(list(enumerate(values)), f"{key} long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(rows(texts, "doc_id"), rows(items, "item_id")).collect()}


def test_benchmark_questions_with_words_added_or_missing(spark):
    item = "Yesterday the farmer Brown sold 12 kg of ripe apples and then 12 kg of pears to his neighbour Green for 30 dollars in all"
    town = "On the way to Paris the driver stopped in Rome and paid 12 kg of gold for 20 litres of oil"
    other_town = town.replace("Paris", "New York").replace("Rome", "Los Angeles").replace("12 kg", "15kg").replace("20 litres", "$35")
    other_form = "On the way to school the children stopped in a shop and paid with coins for some bread and cheese"
    assert _found(spark, [item.replace("pears", "green pears"), other_town, other_form], [item, town]) == {(0, 0), (1, 1)}


def test_benchmark_questions_with_names_that_open_sentences(spark):
    item = "Tom has 5 apples. Anna has 7 apples. Tom gives Anna 2 apples. How many apples does Tom have?"
    once = "Tom buys some bread and two eggs at the market. Anna eats most of it before noon."
    other = lambda text: text.replace("Tom", "Omar").replace("Anna", "Mary Lou").replace("5", "8")
    assert _found(spark, [other(item), other(once)], [item, once]) == {(0, 0), (1, 1)}


def test_benchmark_questions_with_numbers_in_words_and_names_in_other_scripts(spark):
    eggs = "A farmer puts twelve eggs into each of twenty-one boxes and sells seven boxes on the way. How many eggs are left in the boxes at the end?"
    items = [
        eggs,
        "Утром фермер Иванов продал 12 мешков яблок своему соседу Петрову, а потом купил у него 30 мешков зерна для коровы",
        "Το πρωί ο αγρότης Γιώργος πούλησε 12 μήλα στον γείτονά του Νίκο και μετά αγόρασε από αυτόν 30 αυγά για το σπίτι",
    ]
    changes = {"twelve": "eleven", "twenty-one": "35", "seven": "two hundred", "Иванов": "Сидоров", "Петрову": "Орлову", "Γιώργος": "Πέτρος", "Νίκο": "Ανδρέα", "12": "15", "30": "44"}
    texts = []
    for text in items:
        for old, new in changes.items():
            text = text.replace(old, new)
        texts.append(text)
    other = "A baker puts the bread into each of his ovens and eats two of the rolls on the way home to his wife and children"
    assert _found(spark, [*texts, other], items) == {(0, 0), (1, 1), (2, 2)}


def test_benchmark_questions_without_a_template_match_verbatim(spark):
    values = "Order these: Anna 12, Bob 15, Carl 18, Dora 21, Emil 24, Fritz 27."
    short = "What is 12 plus 15?"
    texts = [f"It says: {values} And more.", f"so {short.lower()} he asked", values.translate(str.maketrans("1234", "5678")), "What is 12 plus 16?", short, "12 plus"]
    assert _found(spark, texts, [values, short, "?"]) == {(0, 0), (1, 1), (4, 1)}


def test_benchmark_questions_with_other_values(spark, docs, nothing):
    item = "Yesterday the farmer Brown sold 12 kg of ripe apples and then 12 kg of pears to his neighbour Green for 30 dollars in all"
    other = item.replace("12", "45").replace("kg", "lb").replace("Brown", "Miller").replace("30", "99")
    one_changed = item.replace("12", "45", 1)  # one value became two
    rows = [(1, f"so it goes {item} and on"), (2, f"so it goes. {other}"), (3, one_changed), (4, "the farmer sold apples"), (5, None), (None, item)]
    found = decontamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(9, item), (8, None), (9, item)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 9), (2, 9), (3, 9)}
    assert decontamination.drop_contaminated(docs, spark.createDataFrame([], "item_id long, text string")).count() == len(ROWS)
    assert decontamination.benchmark_matches(nothing, docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_share_of_good_texts_is_found_without_bad_ones():
    rows = lambda n, shift: np.hstack([np.ones((n, 1)), rng.normal(shift, 1, (n, 3))])
    for share in (0.3, 0.8):
        unlabelled = rng.permutation(np.vstack([rows(int(4000 * share), 1.5), rows(int(4000 * (1 - share)), -1.5)]))
        assert abs(quality_classifier.estimated_prior(rows(2000, 1.5), unlabelled) - share) < 0.05


def test_learned_labels_hold_on_unseen_texts(spark, mid_dir, docs, nothing):
    found = language_id.language_query(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = quality_classifier.quality_score_query(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").filter("held_out")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93
    odd = docs.select("doc_id", "text", language_id.language_column(language_id.fit_languages(docs)).alias("x")).collect()
    assert all(r.x.lang_pred == ("xx" if re.search(r"[^\W\d_]", r.text or "") else "und") for r in odd)
    assert language_id.fit_languages(nothing) is None and language_id.keep_known_languages(nothing).count() == 0
    assert quality_classifier.fit_quality(nothing, spark.createDataFrame([], "doc_id long, quality int")) is None
