"""Corpus operators against brute force, exact round trips and held-out labels, on rows built here."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from feedworks.llm import (decontamination, embedding_dedup, html_text, licenses, mixing, near_duplicates, quality,
                           sharding, toxicity, url_filter)

DOCS = "doc_id long, text string, source string, size int"


def sentence(random_, words, n):
    return " ".join(random_.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: random words, copies with a few edits, repeated rows, nulls and empty texts."""
    r = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [sentence(r, words, n) for n in (3, 5, 12, 40, 90, 200, 2000)]
    for base in list(texts):
        for edits in (0, 1, 3, 8):
            copy = base.split()
            for _ in range(edits):
                copy[r.randrange(len(copy))] = r.choice(words)
            texts.append(" ".join(copy))
    texts += ["", " \t\n", None, None, "One two", "one TWO"]
    out = [(i, t, r.choice(["a", "b", "b", None]), 7) for i, t in enumerate(texts)]
    return [*out, out[4], (None, "no id here", "a", 7), (None, None, None, None)]


def components(n, links):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_document_groups_match_brute_force(spark, rows):
    rows = [row for row in rows if row[0] is not None][:-1]
    sets = []
    for _, text, *_ in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
             if i < j and a and b and 100 * len(a & b) >= 75 * len(a | b)]
    expected = {(i, len(s), c) for i, (s, c) in enumerate(zip(sets, components(len(sets), links)))}
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {tuple(r) for r in got} == expected
    assert len(links) > 10


def test_copied_and_repeated_documents_are_one_set(spark, rows):
    # Each document comes twice, once more under another id, and once without any.
    docs = [(i, text) for i, text, *_ in rows if i is not None][:-1]
    more = docs + docs + [(i + 10_000, text) for i, text in docs] + [(None, text) for _, text in docs]
    once = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    found = near_duplicates.near_duplicates(spark.createDataFrame(more, "doc_id long, text string")).collect()
    assert len(found) == len(more)
    assert all(r["component_id"] == once[r["doc_id"] % 10_000] for r in found if r["doc_id"] is not None and r["n_shingles"])


def test_tokens_of_sets_are_dealt_out_once_for_each_join(spark):
    held = spark.createDataFrame([(1, 7, 1, b"", b"")], "set_id long, holder long, n long, map binary, tokens binary")
    holders = held.groupBy("set_id").agg({"holder": "min"}).toDF("set_id", "holder")
    chosen = spark.createDataFrame([(1, [(5, 0)])], "set_id long, at array<struct<root: long, slice: int>>")
    pairs = spark.createDataFrame([(1, 1)], "a long, b long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df, times in ((near_duplicates.placed_sets(chosen, held, holders), 1),
                          (near_duplicates.confirmed_links(pairs, held, holders), 3)):
            plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
            assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[.*tokens", plan)) == times
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_vector_links_match_brute_force(spark):
    r = np.random.default_rng(1)
    base = r.normal(size=(12, 16))
    vectors = np.concatenate([base, base + r.normal(size=(12, 16)) * 0.2, base[:4], base[:3] * 5])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    label = components(len(vectors), np.argwhere(np.triu(near)).tolist())
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, [])]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(data + odd, "vec_id long, embedding array<double>"))
    expected = {(i, int(near[i].sum()), label[i], i == label[i]) for i in range(len(vectors))}
    assert {tuple(row) for row in got.collect()} == expected | {(i, 0, i, True) for i, _ in odd}


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, 2.0, float(i % 3)]) for i in range(9)] + [(10, [3.0, 4.0]), (11, [3.0, 4.1]), (12, [5.0])]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.99)
    assert {r["vec_id"]: r["component_id"] for r in got.collect()} == {i: i % 3 for i in range(9)} | {10: 10, 11: 10, 12: 12}


@pytest.mark.parametrize("n", [1, 2, 3, 100, 4097])
def test_permutation_is_one_to_one(n):
    assert sorted(sharding.permute(np.arange(n), n)) == list(range(n))


def test_shards_differ_by_one_row_and_reruns_agree(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    places = [sorted((r["shard"], r["slot"], str(r["doc_id"])) for r in
                     sharding.shard_rows(docs.repartition(n), ["doc_id", "text"], 4).collect()) for n in (1, 5)]
    assert places[0] == places[1]
    counts = Counter(shard for shard, _, _ in places[0])
    assert max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(slot for s, slot, _ in places[0] if s == shard) == list(range(n)) for shard, n in counts.items())


def test_targets_share_out_what_small_sources_cannot_take(spark):
    sizes = {"a": 10, "b": 1000, "c": 5, "d": 2000, None: 300}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(frame).collect()}
    weight, open_, target, left = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2])), set(sizes), {}, sum(sizes.values())
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] if full else share * weight[s] for s in full or open_}
        left -= sum(3 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    assert got == pytest.approx(target)


def test_sources_end_within_a_document_of_their_target(spark):
    r = random.Random(4)
    docs = [(i, "w " * r.choice((3, 40, 900)), "abcd"[i * i % 4], 0) for i in range(300)]
    rows = mixing.mix_sources(spark.createDataFrame(docs, DOCS)).collect()
    sizes = Counter()
    for _, text, source, _ in docs:
        sizes[source] += len(text) // 2
    targets = {r["source"]: r["target"] for r in mixing.source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    taken = Counter()
    for row in rows:
        taken[row["source"]] += len(row["text"]) // 2
    assert all(abs(taken[source] - target) <= 900 for source, target in targets.items())


def test_mix_keeps_columns_and_repeats_no_document_too_often(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    mix = mixing.mix_sources(docs)
    taken = mix.collect()
    assert mix.columns == docs.columns
    assert max(Counter(r["text"] for r in taken).values()) <= 3 * max(Counter(t for _, t, *_ in rows).values())
    words = sum(len((t or "").split()) for _, t, *_ in rows)
    assert 0.5 * words < sum(len(r["text"].split()) for r in taken) <= words


def test_edited_benchmark_items_are_found_and_others_are_not(spark):
    r = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, sentence(r, words, r.randint(8, 60))) for i in range(60)] + [(900, None), (901, ""), (902, "w1")]
    docs = []
    for i, text in items[:60]:
        leak = text.split()
        for _ in range(len(leak) // 8):
            leak[r.randrange(len(leak))] = "edited"
        docs.append((i, f"{sentence(r, words, 50)} {' '.join(leak)} {sentence(r, words, 50)}", "a", 1))
    clean = [(i, sentence(r, words, 300), "a", 1) for i in range(100, 140)] + [(200, None, None, None), (201, "", "", 0)]
    frame, benchmark = spark.createDataFrame(docs + clean, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = {(x["doc_id"], x["item_id"]) for x in decontamination.find_leaks(frame, benchmark).collect()}
    assert found <= {(i, i) for i in range(60)} and len(found) >= 58
    assert {x["doc_id"] for x in decontamination.without_leaks(frame, benchmark).collect()} >= {i for i, *_ in clean}


@pytest.mark.parametrize("length", [8, 10, 12, 15, 20, 40])
def test_edited_items_of_every_length_are_found(length):
    r = random.Random(length)
    words, weights = [f"w{i}" for i in range(3000)], [1 / (i + 3) for i in range(3000)]
    items, texts = [], []
    for i in range(300):
        item = r.choices(words, weights, k=length)
        items.append((i, " ".join(item)))
        for place in r.sample(range(length), int(length * decontamination.EDITS_PER_WORD)):
            item[place] = r.choice(words)
        texts.append(decontamination.word_hashes(" ".join([*r.choices(words, weights, k=20), *item, *r.choices(words, k=20)])))
    found = {(text, item) for text, item, _ in decontamination.LeakFinder(items).find(texts)}
    assert sum((i, i) in found for i in range(300)) >= 0.9 * 300


def test_edit_distance_of_the_best_passage():
    assert decontamination.edit_distance_within(list("kitten"), list("xxsittingxx")) == 2
    assert decontamination.edit_distance_within(list("abc"), []) == 3


def test_longest_url_rule_wins(spark):
    urls = ["https://WWW.example.com/en/1", "http://m.example.com/en/x?q", "http://a.net/es/#", "http://a.net/de/", "http://example.com",
            "http://notexample.com/en/", None, "", "com/"]
    rules = spark.createDataFrame(url_filter.RULES, "verdict string, host string, path string")
    frame = spark.createDataFrame([(u, "x") for u in urls], "url string, rule string")
    got = {r["url"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(frame, rules).collect()}
    assert [got[u] for u in urls] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("net/es/", "block"), (None, "allow"), (None, "allow"),
        ("com/", "allow"), (None, "allow"), (None, "allow"), (None, "allow")]


def test_main_text_leaves_out_page_furniture():
    page = ("<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class='cookie-notice'>We use cookies on this page.</div>"
            "<article><h1>Head &amp; line</h1><p>Some  long text\nwith words<br>in it.<p>Short.<form>Mail?</form></article>"
            "<div id='comments'><p>I disagree with all of this, said a reader.</p></div><footer>End</footer></body></html>")
    assert html_text.main_text(page) == "Head & line\nSome long text with words in it.\nShort."
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<![if x]><p>a")] == ["", "", "", "a"]


STORY = ["The council has approved a new plan for the river banks, which will take three years and cost nine million.",
         "Work starts in spring, and the old bridge stays open until the new one is ready for trams and bicycles.", "So far, so good."]


@pytest.mark.parametrize("page", [
    "<nav>x</nav><article class='post category-social tag-cookies'>{}</article>",
    "<div class='ad-free-reading'>{}</div>",
    "<div><a href=1>Home</a> <a href=2>News</a></div><div>{}</div><div>Copyright 2024 Example Corp. All rights reserved.</div>",
    "<ul><li><a href=1>Home</a></li><li><a href=2>News</a></li></ul><div>{}</div><div>© 2024 Example</div>",
    "<div>{}</div><div class='comments'><p>Readers may write more than the author did, and often they do, at length and with "
    "great heat, about bridges, trams, bicycles, trees and each other, until the night falls over the river banks again. "
    "None of this belongs to the article, however long it is and however well it may be written.</p></div>",
    "<div class='sidebar-left'><p>Most read today: ten bridges.</p></div><div>{}</div><div class='ad'>Buy a bicycle now.</div>"])
def test_main_text_is_kept_and_the_rest_is_not(page):
    assert html_text.main_text(page.format("".join(f"<p>{x}</p>" for x in STORY))).split("\n") == STORY


def test_licences_need_their_sentences_in_order(spark):
    mit = ". ".join(licenses.SENTENCES[k] for k in ("mit-grant", "mit-notice", "mit-warranty", "mit-liability")) + "."
    texts = [mit, "Some words\nReleased under the MIT License.", licenses.SENTENCES["mit-notice"], None, "", "No license."]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r["doc_id"], r["license"], r["extent"]) for r in licenses.find_licenses(frame).collect()}
    assert got == {(0, "MIT", "text"), (1, "MIT", "name")}


def test_a_sentence_counts_for_the_longest_licence_only(spark):
    text = lambda *ids: ". ".join(licenses.SENTENCES[x] for x in ids)
    two = text("bsd-grant", "bsd-source", "bsd-binary")
    three = f"Copyright (c) 1999 A. Maker. All rights reserved. {text('bsd-grant', 'bsd-source', 'bsd-binary', 'bsd-endorse')}"
    texts = [three, three.replace("the copyright holder nor", "the University of Nowhere nor"), two, f"{three}. {two}",
             "All rights reserved.", text("unlicense-released"), text("zlib-warranty", "zlib-grant"), text("boost-grant"), text("epl2-terms")]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r["doc_id"], r["license"]) for r in licenses.find_licenses(frame).collect())
    assert got == [(0, "BSD-3-Clause"), (1, "BSD-3-Clause"), (2, "BSD-2-Clause"), (3, "BSD-2-Clause"), (3, "BSD-3-Clause"),
                   (4, "All-rights-reserved"), (5, "Unlicense"), (6, "Zlib"), (7, "BSL-1.0"), (8, "EPL-2.0")]


@pytest.mark.parametrize("query, column", [(quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_classifiers_hold_on_unseen_labels(spark, sf001, query, column):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", column)
    seen = query(spark, sf001).filter("held_out").join(labels, "doc_id").collect()
    assert len(seen) > 50
    assert sum(r["predicted"] == r[column] for r in seen) >= 0.95 * len(seen)


def test_expressions_of_few_texts_count_in_a_large_corpus(spark):
    counts = spark.createDataFrame([("usual", 90_000_000, 9_000_000), ("seldom", 0, 100)], "word string, ordinary long, toxic long")
    assert [r["word"] for r in toxicity.level(counts, "word")[0].collect()] == ["seldom"]


def labelled_texts(toxic, ordinary):
    """Texts and labels made up for the test; "vile" and "nasty" stand for insults."""
    r = random.Random(11)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    return [(i, sentence(r, words, 40) + " vile nasty" * (i < toxic), int(i < toxic)) for i in range(toxic + ordinary)]


def test_joined_and_held_toxicity_models_agree(spark, monkeypatch):
    docs = spark.createDataFrame([*labelled_texts(20, 160), (500, None, None), (501, "", None), (501, "", None)],
                                 "doc_id long, text string, label int")
    labels = docs.select("doc_id", "label").dropna()
    scores = []
    for held in (toxicity.HELD_ENTRIES, -1):
        monkeypatch.setattr(toxicity, "HELD_ENTRIES", held)
        rows = toxicity.with_toxicity(docs, toxicity.train(docs, labels)).collect()
        scores.append([r["score"] for r in sorted(rows, key=lambda r: r["doc_id"])])
    assert scores[0] == pytest.approx(scores[1]) and len(scores[0]) == 183
    assert min(scores[0][:20]) > 0.5 > max(scores[0][20:180])


@pytest.mark.parametrize("held", [toxicity.HELD_ENTRIES, -1])
def test_toxicity_of_ordinary_words_that_stand_together(spark, monkeypatch, held):
    """Both classes hold the made-up words "gutter" and "talk"; only toxic texts put them side by side."""
    monkeypatch.setattr(toxicity, "HELD_ENTRIES", held)
    r = random.Random(8)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    texts = []
    for i in range(400):
        toxic, text = i % 2, sentence(r, words, 30).split()
        text[10:10] = ["gutter", "talk"] if toxic else ["gutter", words[0], "talk"]
        texts.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.filter("doc_id < 300").select("doc_id", docs["toxic"].alias("label")))
    scored = toxicity.with_toxicity(docs.filter("doc_id >= 300"), model).collect()
    assert sum((x["score"] >= 0.5) == bool(x["toxic"]) for x in scored) >= 95


def test_words_that_stand_together_in_ordinary_texts_speak_for_them(spark):
    """Both classes hold the made-up words "gutter" and "talk"; only ordinary texts put them side by side."""
    r = random.Random(8)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    texts = []
    for i in range(400):
        text = sentence(r, words, 30).split()
        text[10:10] = ["gutter", r.choice(words), "talk"] if i % 2 else ["gutter", "talk"]
        texts.append((i, " ".join(text), i % 2))
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.filter("doc_id < 300").select("doc_id", docs["toxic"].alias("label")))
    scored = toxicity.with_toxicity(docs.filter("doc_id >= 300"), model).collect()
    assert sum((x["score"] >= 0.5) == bool(x["toxic"]) for x in scored) >= 95


@pytest.mark.parametrize("toxic, ordinary", [(90, 90), (150, 30)])
def test_toxicity_is_told_apart_whatever_the_balance_of_labels(spark, toxic, ordinary):
    docs = spark.createDataFrame(labelled_texts(toxic, ordinary), "doc_id long, text string, label int")
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, docs.select("doc_id", "label"))).collect()
    assert all((r["score"] >= 0.5) == r["label"] for r in scored)


@pytest.mark.parametrize("mark", ["#", " *", "//", "REM", ""])
def test_licence_headers_are_found_in_source_comments(spark, mark):
    apache = ["Copyright 2020 Some Authors", "", 'Licensed under the Apache License, Version 2.0 (the "License");',
              "you may not use this file except in compliance with the License.", "You may obtain a copy of the License at", "",
              "    http://www.apache.org/licenses/LICENSE-2.0", "", "Unless required by applicable law or agreed to in writing, software",
              'distributed under the License is distributed on an "AS IS" BASIS,',
              "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
              "See the License for the specific language governing permissions and", "limitations under the License."]
    gpl = ["Copyright (C) 2020 Some Authors", "", *". ".join(licenses.SENTENCES[k] for k in ("gpl3-terms", "gpl-warranty", "gpl-see"))
           .replace(" under ", "\nunder ").split("\n")]
    texts = ["\n".join(f"{mark} {line}" for line in lines) + "\nimport os\n" for lines in (apache, gpl)]
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"], r["extent"]) for r in got} == {(0, "Apache-2.0", "notice"), (1, "GPL-3.0-or-later", "notice")}


def test_reserved_rights_and_further_licences_are_named(spark):
    texts = {"Some words.\nAll rights reserved.": {"All-rights-reserved"}, "Licensed under CC BY-SA 4.0.": {"CC-BY-SA-4.0"},
             "# SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0": {"MIT", "Apache-2.0", "GPL-2.0-only"},
             "/* SPDX-License-Identifier: BSD-3-Clause */": {"BSD-3-Clause"}, "A reserved reader.": set(),
             **{f"This library {licenses.SENTENCES[k]}.": {name} for k, name in (
                 ("lgpl21-terms", "LGPL-2.1-or-later"), ("agpl3-terms", "AGPL-3.0-or-later"))},
             licenses.SENTENCES["mpl-terms"]: {"MPL-2.0"}, "Licensed under CC0 1.0": {"CC0-1.0"}}
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in got} == {(i, name) for i, names in enumerate(texts.values()) for name in names}


@pytest.mark.parametrize("tag, repeats", [("article", 1), ("div", 12)])
def test_main_text_of_a_page_wrapped_in_a_form(tag, repeats):
    lines = ["This is a long line of running text in the page."] * repeats
    page = (f"<body><form id='aspnetForm'><label>Name</label><input><select><option>One</select><{tag}>"
            f"{''.join(f'<p>{line}</p>' for line in lines)}</{tag}><button>Send</button></form></body>")
    assert html_text.main_text(page) == "\n".join(lines)
    assert html_text.main_text("<body><form><p>Your address will not be shown to anyone.</p><input></form></body>") == ""


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "What is the capital of France?"), (3, "the")], "item_id long, text string")
    texts = ["He asked: who wrote  Faust? Then: who wrote Faust?", "What is the capital of France?", "what is the capital of", "France? who wrote", "Faust?", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert sorted(map(tuple, decontamination.find_leaks(docs, items).collect())) == [(0, 1, 0), (1, 2, 0)]
    assert sorted(r["doc_id"] for r in decontamination.without_leaks(docs, items).collect()) == [2, 3, 4, 5]
