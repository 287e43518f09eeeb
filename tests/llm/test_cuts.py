"""Where texts are cut doesn't depend on the texts beside them, nor results on the order of rows."""

from __future__ import annotations

import os
import random

import numpy as np

from tests.llm.conftest import prose
from tickyard.llm import lines, packing, versions
from tickyard.llm.units import units


def made_texts() -> list[str]:
    """Invented texts with few sentence ends, long stretches without spaces, and very short ones."""
    rng = random.Random(11)
    letters = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(60, 400))) for _ in range(40)]
    return [prose(n, 5 + 7 * n).replace(".", "") for n in range(60)] + letters + ["", " ", "a", "a b", "\n\n"]


def test_cuts_depend_on_the_text_alone():
    texts = [t.encode() for t in made_texts()]
    alone = {t: units([t], short=short) for short in (True,) for t in texts}
    for seed in range(5):
        random.Random(seed).shuffle(texts)
        cut = units(texts)
        for n, t in enumerate(texts):
            part = slice(cut.first[n], cut.first[n + 1])
            assert (cut.starts[part] - cut.begins[n] == alone[t].starts).all()
            assert (cut.ends[part] - cut.begins[n] == alone[t].ends).all()


def test_equal_texts_have_equal_fingerprints():
    texts = made_texts() * 2
    random.Random(1).shuffle(texts)
    prints = dict(zip(texts, versions.fingerprints(versions.all_digests(texts))))
    random.Random(2).shuffle(texts)
    assert dict(zip(texts, versions.fingerprints(versions.all_digests(texts)))) == prints


def test_repeated_passages_for_any_order_of_rows(spark, monkeypatch):
    monkeypatch.setattr(lines, "BATCH", 7)
    rng = random.Random(4)
    passages = [prose(500 + n, 70) for n in range(8)]
    rows = []
    for n in range(60):
        parts = [prose(n, rng.randint(1, 60)), rng.choice(passages), prose(900 + n, 20), rng.choice(passages)]
        rows.append((n % 50, rng.choice([" ", "\n"]).join(parts)))
    results = []
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(1 + 2 * seed)
        results.append(sorted(map(tuple, lines.drop_repeated_passages(table).collect())))
    assert results[0] == results[1] == results[2]
    assert sum(r[2] for r in results[0]) > 50


def test_very_long_white_space_is_packed(spark):
    texts = [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b c d", "x y z"]
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    encoder = packing.WordEncoder(os.environ["TOKENIZER_DIR"])
    for doc, text in enumerate(texts):
        held = sorted((p.start, p.length) for p in pieces if p.doc_id == doc)
        tokens = len(encoder.full.encode(text, add_special_tokens=False).ids) + 1
        assert np.cumsum([0, *(n for _, n in held)]).tolist() == [*(s for s, _ in held), tokens]
