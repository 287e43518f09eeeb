"""Spelling variants, near vectors and ranked search against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tickyard.llm import search, spelling, terms, vectors

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


# -- terms -------------------------------------------------------------------------


@pytest.mark.parametrize("piece", [40, 1 << 20])
def test_terms_equal_a_scan(texts, monkeypatch, piece):
    monkeypatch.setattr(terms, "PIECE", piece)
    plain = [t or "" for _, t in texts[:20]] + ["ÀÉ×÷ÿ Ā€A", "x" * 100 + " y", "\U0001f600 aİ"]
    for inside, pattern in ((terms.any_script, TERM), (terms.latin_letters, re.compile("[a-zÀ-ÿ]+"))):
        got = Counter()
        for found in terms.count_terms([t.encode() for t in plain], inside):
            for row, term, count in zip(found.row.tolist(), found.term.tolist(), found.count.tolist()):
                got[row, found.terms[term].as_py().decode()] += count
        assert got == Counter((row, w) for row, t in enumerate(plain) for w in pattern.findall(t.translate(UPPER)))


# -- spelling variants -------------------------------------------------------------


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    cuts = {b[:i] + b[i + 1 :] for i in range(len(b))}
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return a in cuts


def plain_groups(counts: dict[str, int]) -> dict[str, tuple]:
    out = {}
    for w, n in counts.items():
        near = sorted((-counts[v], v) for v in counts if v != w and one_edit(w, v))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        out[w] = form, n, len(near), counts[form] if form else None
    for w in out:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w] = (out[w][0], root, *out[w][1:])
    return out


@pytest.mark.parametrize("tile", [spelling.TILE, 7])
def test_spelling_groups_match_all_pairs(spark, tile):
    rng = random.Random(3)
    words = []
    for _ in range(60):  # few letters, so that halves repeat and edits have several readings
        word = "".join(rng.choice("abé") for _ in range(rng.randint(7, 10)))
        words += [word] * rng.choice([2, 3, 30, 400])
        for _ in range(4):
            at = rng.randrange(len(word))
            words += [word[:at] + rng.choice(["", "b" + word[at], "z"]) + word[at + 1 :]] * rng.choice([1, 2, 25])
    words += ["x" * 300 + "y", "x" * 300 + "z"] * 2 + ["short", "short", "漢字漢字漢字漢", "漢字漢字漢字漢", "漢字漢字漢字字", "漢字漢字漢字字"]
    rows = [(w, 1, "k") for w in words] + [(None, 1, "k")]
    got = spelling.spelling_groups(spark.createDataFrame(rows, "word string, times int, half string"), tile=tile)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    counts = {w: n for w, n in Counter(words).items() if n >= 2 and len(w) >= 7}
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == plain_groups(counts)


def test_words_of_documents(docs, texts):
    got = Counter()
    for r in spelling.document_words(docs).collect():
        got[r.doc_id, r.word] += r.times
    assert got == Counter((i, w) for i, t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(UPPER)))


# -- near vectors ------------------------------------------------------------------


def plain_links(rows: list[tuple]) -> dict[int, tuple]:
    fit = [v and None not in v and np.isfinite(v).all() and any(v) for _, v, _ in rows]
    unit = [np.array(v) / max(map(abs, v)) if ok else None for ok, (_, v, _) in zip(fit, rows)]
    unit = [None if u is None else u / np.linalg.norm(u) for u in unit]
    linked: list[set[int]] = [set() for _ in rows]
    for i, j in combinations(range(len(rows)), 2):
        if unit[i] is None or unit[j] is None or len(unit[i]) != len(unit[j]) or rows[i][2] is None or rows[i][2] != rows[j][2]:
            continue
        if unit[i] @ unit[j] >= vectors.LEAST:
            linked[i].add(j)
            linked[j].add(i)
    out = {}
    for i, (key, _, _) in enumerate(rows):
        reached, open_ = {i}, [i]
        while open_:
            new = linked[open_.pop()] - reached
            reached |= new
            open_ += new
        least = min(rows[k][0] for k in reached)
        out[key] = len(linked[i]), least, least == key
    return out


@pytest.fixture(scope="module")
def made_vectors() -> list[tuple]:
    rng = np.random.default_rng(1)
    rows = []
    for size in (3, 5, 16):
        centres = rng.normal(size=(12, size))
        for i in range(200):
            vector = (centres[i % 12] + rng.normal(size=size) * 0.15).tolist()
            rows.append((len(rows) * 7 % 5003, vector, int(rng.integers(3)) if i % 20 else None))
    odd = [None, [], [0.0] * 5, [math.nan] * 5, [1.0, None, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0, 0.0], [1e-300] * 5, [1e300] * 5]
    return rows + [(9000 + i, v, 1) for i, v in enumerate(odd)]


def test_near_vectors_match_all_pairs(spark, made_vectors, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF", 16)
    monkeypatch.setattr(vectors, "CHUNK", 40)
    monkeypatch.setattr(vectors, "INTERVAL", 1500)
    table = spark.createDataFrame([(*r, 1) for r in made_vectors], "vec_id long, embedding array<double>, label int, home int")
    assert {r[0]: tuple(r)[1:] for r in vectors.near_vectors(table).collect()} == plain_links(made_vectors)


def test_repeated_and_null_ids(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (None, [1.0, 0.2], 1), (5, [0.0, 1.0], 1), (5, [0.1, 1.0], 1)]
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    expected = Counter({(1, 2, None, False): 2, (2, 2, None, False): 1, (None, 2, None, True): 1, (5, 0, 5, True): 2})
    assert Counter(map(tuple, got.collect())) == expected


# -- ranked search -----------------------------------------------------------------


def plain_search(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counted = [(i, Counter(TERM.findall((t or "").translate(UPPER)))) for i, t in docs]
    n = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, held in counted:
            m = 100 - 25 + 25 * sum(held.values()) * n // total
            score = 0
            for t, times in Counter(TERM.findall((text or "").translate(UPPER))).items():
                if t in held:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                    score += times * weight * (1_000_000_000 * held[t] // (1000 * held[t] + 12 * m))
            if score:
                scores.append((-score, doc is not None, doc or 0, doc))
        out += [(item, rank + 1, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top])]
    return out


@pytest.mark.parametrize(("shard", "bundle", "top"), [(search.SHARD, search.BUNDLE, 5), (1000, 2, 40)])
def test_search_matches_plain_scores(spark, docs, texts, monkeypatch, shard, bundle, top):
    monkeypatch.setattr(search, "SHARD", shard)
    monkeypatch.setattr(search, "BUNDLE", bundle)
    items = [(n, t[:150]) for n, (_, t) in enumerate(texts) if t] + [(100, None), (101, "nowhere"), (102, "SE se x é"), (None, "x an")]
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, shard int")
    got = search.search(docs, table.unionAll(table.where("item_id = 102")), top)
    assert Counter(map(tuple, got.collect())) == Counter(plain_search(texts, items, top))


def test_empty_tables(spark, docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert search.search(docs, none).collect() == search.search(no_docs, none).collect() == []
    assert search.search(no_docs, spark.createDataFrame([(1, "a")], "item_id long, text string")).collect() == []
    assert spelling.spelling_groups(spelling.document_words(no_docs)).collect() == []
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
