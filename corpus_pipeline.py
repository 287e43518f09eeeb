"""From raw documents to packed training sequences.

Five stages run in order: documents of poor quality go, passages that occur
earlier in the corpus are cut, one document of each group of near copies stays,
documents that hold benchmark items go, and the rest is packed into token
sequences.  Each stage's result is written as Parquet in the cluster's shared
folder and read again by the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickyard.llm import benchmarks, lines, packing, quality, simhash
from tickyard.tables import new_run_dir, table_path


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return quality.keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines of passages that occur earlier; every document stays, if only as an empty text."""
    return lines.drop_repeated_passages(docs).select(*docs.columns)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item, edited or not."""
    return benchmarks.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all remaining text into token sequences."""
    return packing.pack(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", classify_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table root; returns the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
