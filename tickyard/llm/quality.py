"""Text quality by regularised quadratic discriminant analysis.

A document is described by a few transformed statistics of its whole text.
Each class of labelled documents has a Gaussian over them, whose covariance is
shrunk towards the pooled one and towards its own diagonal.  A score compares
the two log densities; their Mahalanobis terms use Cholesky factors that are
computed once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickyard.llm.common import packed, slim
from tickyard.tables import cut_lineage

FEATURES = ("words", "capitals", "symbols", "digits", "word_bytes", "distinct_pairs", "top_word", "line_bytes")
#: Weight of the pooled covariance, and then of the diagonal, in each class's covariance.
POOLED, DIAGONAL = 0.1, 0.05
ACCEPT = 0.7

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "!#$%&*+/<=>@\\^_`{|}~"]] = True


def text_statistics(text: bytes) -> list[float]:
    """Transformed statistics of one text, in the order of ``FEATURES``; all finite, for empty texts too."""
    words = text.split()
    n = len(words)
    bytes_ = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters, filled = bytes_[_LETTER].sum(), bytes_.sum() - bytes_[[9, 10, 11, 12, 13, 32]].sum()
    share = lambda part, whole: float(np.log((part + 0.5) / (whole + 25)))
    pairs = len(set(zip(words, words[1:])))
    top = max(Counter(words).values()) if words else 0
    return [
        float(np.log1p(n)),
        share(bytes_[65:91].sum(), letters),
        share(bytes_[_SYMBOL].sum(), filled),
        share(bytes_[48:58].sum(), filled),
        float(np.log((filled + 5) / (n + 1))),
        float(np.log((pairs + 1) / max(n, 1))),
        share(top, n),
        float(np.log((len(text) + 1) / (bytes_[10] + 1))),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key`` and ``stats``, an array of doubles, of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            stats = pa.array([text_statistics(t.as_py()) for t in b["text"]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["text_key"], stats], ["doc_id", "text_key", "stats"])

    texts = slim(docs).withColumn("text", F.col("text").cast("binary"))
    return texts.mapInArrow(run, "doc_id long, text_key long, stats array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussians, each as log prior, mean and inverse Cholesky factor."""

    classes: tuple[tuple[float, np.ndarray, np.ndarray], ...]

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        if len(self.classes) < 2:
            return np.full(len(stats), self.classes[0][0] if self.classes else 0.5)
        low, high = (
            prior + np.log(np.diag(root)).sum() - 0.5 * (((stats - mean) @ root.T) ** 2).sum(axis=1)
            for prior, mean, root in self.classes
        )
        return 1 / (1 + np.exp(np.clip(low - high, -500, 500)))


def _moments(labelled: DataFrame, size: int) -> list[Row]:
    """Per label the count, sums and sums of products, aggregated where the rows are."""
    x = [F.get("stats", i) for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    return (
        labelled.groupBy("label")
        .agg(
            F.count("*").alias("n"),
            F.array(*(F.sum(c) for c in x)).alias("sums"),
            F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("products"),
        )
        .orderBy("label")
        .collect()
    )


def fit(labelled: DataFrame, pooled: float = POOLED, diagonal: float = DIAGONAL) -> Discriminant:
    """Fit on all rows of ``label`` (0 or 1) and ``stats``.

    With one class alone every score is that class; without rows it is 0.5."""
    size = len(FEATURES)
    rows = _moments(labelled.where("label in (0, 1)"), size)
    if len(rows) < 2:
        return Discriminant(tuple((float(r["label"]), np.zeros(size), np.eye(size)) for r in rows))
    total, own = sum(r["n"] for r in rows), []
    for r in rows:
        square = np.zeros((size, size))
        square[np.triu_indices(size)] = r["products"]
        mean = np.array(r["sums"]) / r["n"]
        own.append((r["n"], mean, (square + np.triu(square, 1).T) / r["n"] - np.outer(mean, mean)))
    within = sum(n * c for n, _, c in own) / total
    classes = []
    for n, mean, cov in own:
        cov = (1 - pooled) * cov + pooled * within
        cov = (1 - diagonal) * cov + diagonal * np.diag(np.diag(cov)) + 1e-6 * np.eye(size)
        classes.append((float(np.log(n / total)), mean, np.linalg.inv(np.linalg.cholesky(cov))))
    return Discriminant(tuple(classes))


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Quality of every document, learnt from ``labels`` (``doc_id, quality``).

    Returns ``doc_id, text_key, score``, one row per input row; scores lie in
    0 to 1 and empty texts have one too.  ``learn_from`` is a condition on
    ``doc_id`` that keeps labels for a later test.  Labels that are null or
    name no document are left out; a document labelled twice counts twice.
    """
    stats = cut_lineage(document_statistics(docs))
    known = labels.where(learn_from) if learn_from is not None else labels
    model = fit(stats.join(known.select("doc_id", F.col("quality").alias("label")), "doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.array(b["stats"].values.to_numpy(zero_copy_only=False)).reshape(b.num_rows, -1)
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["text_key"], pa.array(model.score(x))], ["doc_id", "text_key", "score"])

    return stats.mapInArrow(run, "doc_id long, text_key long, score double")


def keep_good(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The documents whose quality score reaches ``accept``, with all their columns."""
    good = quality_scores(docs, labels).where(F.col("score") >= accept).select("doc_id", "text_key").distinct()
    good = good.withColumnsRenamed({"doc_id": "good_id", "text_key": "good_key"})
    rows = packed(docs)
    same = rows["doc_id"].eqNullSafe(good["good_id"]) & (rows["text_key"] == good["good_key"])
    return rows.join(good, same, "left_semi").select("row.*")
