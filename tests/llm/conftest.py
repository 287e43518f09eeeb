"""Small invented documents, odd rows among them."""

from __future__ import annotations

import random

import pytest

#: Extra columns carry names that operators use inside.
SCHEMA = "doc_id long, text string, row int, text_key string, fp string, covered int, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up words in sentences and lines."""
    rng = random.Random(seed)
    out = []
    for n in range(words):
        word = "".join(rng.choice(["an", "er", "th", "on", "ti", "re", "é"]) for _ in range(rng.randint(1, 4)))
        out.append(word + (".\n" if n % 12 == 11 else ". " if n % 6 == 5 else " "))
    return "".join(out).strip()


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    base = [prose(n, 60 + 9 * n) for n in range(12)]
    rows = [(n, t) for n, t in enumerate(base)]
    rows += [(20, base[3]), (21, base[3]), (22, base[4].replace("an", "re", 1)), (23, base[5] + "\n" + base[6])]
    rows += [(None, base[7]), (None, prose(99, 50)), (30, None), (31, ""), (31, ""), (32, " \n\n\n "), (33, "x")]
    rows += [(34, prose(98, 80)), (34, prose(98, 80)), (34, prose(97, 80)), (35, "se " * 400), (36, prose(96, 9000))]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "k", "f", 2, len(t or "")) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
