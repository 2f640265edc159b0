"""Phrase fingerprints, the conversation trie and hard negatives against brute force, on rows built here."""

import random
from collections import defaultdict

import numpy as np
import pytest

from feedworks.llm import hard_negatives, phrase_fingerprints, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_phrases(text):
    known, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in known:
            known.add(text[start:end])
            start = end
    return known


def texts():
    """Invented texts: random letters, halves of others, one letter over and over, other scripts, empty ones."""
    r = random.Random(5)
    out = ["".join(r.choice("abcde ") for _ in range(n)) for n in (1, 2, 50, 900, 5000, 5000)]
    return [*out, out[3][:450] + out[4][:450], "a" * 3000, "æøå 漢字 " * 40, "", None, " "]


def test_phrases_and_likeness_match_plain_parsing(spark):
    rows = texts()
    sets = [plain_phrases((x or "").encode()) for x in rows]
    hashes = phrase_fingerprints.phrase_hashes([(x or "").encode() for x in rows])
    assert [len(set(h.tolist())) for h in hashes] == [len(s) for s in sets]
    table = spark.createDataFrame([(i, x, "other") for i, x in enumerate(rows)], "doc_id int, text string, fingerprint string")
    found = {r["doc_id"]: r for r in phrase_fingerprints.fingerprint_documents(table).collect()}
    assert found[9]["fingerprint"] == found[10]["fingerprint"] == "" and found[10]["n_chars"] == 0
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            near = phrase_fingerprints.share_of_phrases(found[i]["fingerprint"], found[j]["fingerprint"])
            true = len(a & b) / len(a | b) if a | b else 1
            assert abs(near - true) <= (0.15 if len(a | b) > phrase_fingerprints.SIZE else 1e-12)


def conversations():
    """Made-up chats of turns a, b or c; many begin alike, some are equal, one is long, some rows are odd."""
    r = random.Random(2)
    rows = []
    for conv in range(120):
        length = 300 if conv in (7, 8) else r.randrange(1, 6)
        rows += [(conv, t, "user" if t % 2 else "assistant", "a" * 9 if t < 3 and conv % 3 else r.choice("abc") * (t % 4), "x")
                 for t in range(length)]
    rows += [(200, None, None, None, "x"), (200, None, "user", "b", "x"), (200, 0, "user", "a", "x"), (200, 0, "user", "a", "x")]
    return rows + [(None, 1, "user", "lost", "x")]


def brute_trie(rows):
    paths = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            paths[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(p)) for c, p in paths.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    out = []
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                    sum(not children[x] for x in below),
                    sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)))
    return sorted(out, key=str)


@pytest.mark.parametrize("least", [1, 20, 1000])
def test_trie_matches_brute_force_for_any_container_size(spark, monkeypatch, least):
    monkeypatch.setattr(prefix_trie, "LEAST", least)
    rows = conversations()
    paths = prefix_trie.conversation_paths(spark.createDataFrame(rows, TURNS))
    nodes = prefix_trie.prefix_trie(paths).drop("node", "parent").collect()
    assert sorted((tuple(n) for n in nodes), key=str) == brute_trie(rows)
    ends = prefix_trie.end_nodes(paths).join(prefix_trie.prefix_trie(paths).select("node", "depth"), "node")
    assert ends.count() == 121


def test_trie_of_no_conversations_and_of_no_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(prefix_trie.conversation_paths(empty)).count() == 0
    silent = spark.createDataFrame([(4, []), (3, None)], "conv_id long, path array<struct<id: string, chars: int>>")
    assert [tuple(r)[2:] for r in prefix_trie.prefix_trie(silent).collect()] == [(3, 0, None, 2, 0, 1, 0)]


def brute_negatives(rows, anchors):
    out = set()
    whole = {i: (label, [int(np.floor(x * 256)) for x in vector]) for i, vector, label, _ in rows}
    for anchor in anchors:
        own, query = whole[anchor]
        scored = sorted(((-sum(a * b for a, b in zip(query, v)), i, label) for i, (label, v) in whole.items()
                         if len(v) == len(query)))
        for p, positive, _ in [x for x in scored if x[2] == own and x[1] != anchor][:5]:
            fits = [(i, -s) for s, i, label in scored if label != own and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out |= {(anchor, positive, k + 1, i, -p, s) for k, (i, s) in enumerate(fits)}
    return out


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PAIRS", 700)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 9)
    r = np.random.default_rng(4)
    base = r.normal(size=(6, 70))
    rows = [(i, (base[i % 6] + r.normal(size=70) * 0.5).tolist(), int(r.integers(3)), 1) for i in range(300)]
    rows += [(300 + i, rows[i][1], 2, 1) for i in range(20)]
    rows += [(400 + i, r.normal(size=5).tolist(), i % 2, 1) for i in range(30)] + [(500, [0.0] * 70, 1, 1)]
    odd = [(600, None, 1, 1), (610, [None] * 70, 1, 1), (620, [float("nan")] * 70, 1, 1), (630, rows[0][1], None, 1), (640, [], 1, 1)]
    table = spark.createDataFrame([*rows, rows[3], *odd], "vec_id long, embedding array<double>, label int, score int")
    found = [tuple(x) for x in hard_negatives.hard_negatives(table, "vec_id % 10 = 0").collect()]
    assert set(found) == brute_negatives(rows, [i for i, *_ in rows if i % 10 == 0]) and len(found) == len(set(found)) > 500
    assert hard_negatives.hard_negatives(table.limit(0), "true").count() == 0


def test_score_intervals_hold(spark):
    r = np.random.default_rng(6)
    for dims in (1, 3, 64, 100):
        values = r.integers(-300, 300, size=(80, dims))
        rows = hard_negatives.Coded(np.arange(80), np.zeros(80), values)
        low, high = hard_negatives.intervals(rows, slice(None), rows)
        assert (low <= values @ values.T).all() and (values @ values.T <= high).all()
