"""The corpus operators applied to the tables of a table root.

Every job takes ``(spark, root)`` and covers the whole table it reads.  Jobs
that return digests of spans or tokens derive them from the operators' results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.llm import benchmarks, lines, packing, quality, search, secrets, shards, simhash, suffixes, vectors
from tickyard.tables import table_path

SHARDS = 24
#: Of every four labelled documents, one is kept for tests, by a checksum of its id.
HELD_OUT_OF = 4


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and number of edits."""
    hits = benchmarks.benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return hits.select("doc_id", "item_id", "first_word", "end_word", "edits")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines of passages that occur earlier in the corpus."""
    return lines.drop_repeated_passages(_table(spark, root, "documents"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Counts of secrets by kind in every document, and where they are."""
    scanned = secrets.secret_spans(_table(spark, root, "documents"))
    base = [r.kind for r in secrets.BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = secrets.span_list(F.filter("spans", lambda s: s["kind"].isin(base)))
    return scanned.select(
        "doc_id", *map(count, base), F.sha2(listed, 256).alias("base_sha256"), secrets.span_list(F.col("spans")).alias("spans")
    )


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats 100-byte strings that start earlier, and what is left."""
    cleaned = suffixes.drop_repeated_bytes(_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256"
    )


def held_out() -> Column:
    """Documents whose labels are kept for tests (null ids are not)."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(F.pmod(checksum, F.lit(HELD_OUT_OF)) == 2, F.lit(False))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    scores = quality.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"), ~held_out())
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with shards of near-equal bytes."""
    placed = shards.shard(_table(spark, root, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents, packed into token sequences."""
    return packing.pack(_table(spark, root, "documents"))


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Number of near copies of every vector with the same label, and the smallest id among them."""
    return vectors.near_vectors(_table(spark, root, "embeddings"))


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The documents that share most words with each benchmark item, best first."""
    return search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
