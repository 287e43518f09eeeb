"""Shards of near-equal size by range partitioning with sampled splitters.

Records are ordered by a hash of their text, so equal texts lie together.  A
size-weighted sample of the keys gives quantile boundaries, which cut the
records into many more ranges than shards; each range is ordered on its own.
Running sizes over the ranges then place every record in its shard.  A group of
equal texts stays in one shard unless it is larger than a small part of a shard;
larger groups span several ranges and are subdivided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickyard.llm.common import text_or_empty
from tickyard.tables import cut_lineage

RECORD_BYTES = 8
RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 24
#: Groups of equal texts up to this part of a shard are never divided.
WHOLE_GROUP = 0.01


def _position(bounds: list[tuple[int, int]], key: Column, tie: Column) -> Column:
    """How many boundaries lie at or below the key, by binary search."""
    if not bounds:
        return F.lit(0)
    table = F.from_json(
        F.lit('[' + ",".join(f'{{"key":{k},"tie":{t}}}' for k, t in bounds) + ']'), "array<struct<key:bigint,tie:bigint>>"
    )
    steps = F.from_json(F.lit(str([1 << b for b in reversed(range(len(bounds).bit_length()))])), "array<int>")
    here = F.struct(key.alias("key"), tie.alias("tie"))
    return F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when((at + step <= len(bounds)) & (F.get(table, at + step - 1) <= here), at + step).otherwise(at),
    )


def splitters(records: DataFrame, total: int, ranges: int, samples: int) -> list[tuple[int, int]]:
    """Quantile boundaries from a sample in which a record's chance follows its size.

    The sample has about ``samples`` keys whatever the input's size; a record
    that is larger than a sampling interval counts as often as it is longer."""
    every = max(1, total // samples)
    draw = F.pmod(F.xxhash64("tie", F.lit(7)), F.lit(every))
    times = F.floor((F.col("size") + draw) / every).cast("int")
    drawn = sorted((r["key"], r["tie"]) for r in records.select("key", "tie", times.alias("n")).where("n > 0").collect() for _ in range(r["n"]))
    picked = sorted({drawn[len(drawn) * i // ranges] for i in range(1, ranges)}) if drawn else []
    # A key that is picked once starts its range whole; only a key picked again is divided inside.
    bounds, before = [], None
    for key, tie in picked:
        bounds.append((key, tie) if key == before else (key, -(2**63)))
        before = key
    return bounds


def shard(docs: DataFrame, shards: int, whole_group: float = WHOLE_GROUP) -> DataFrame:
    """Place every document in one of ``shards`` shards of near-equal bytes.

    A record's size is its text's UTF-8 bytes (null: none) plus 8.  Returns
    ``doc_id, size, text_crc32, shard, slot``, one row per input row; slots
    count from 0 without holes in each shard.  Shard sizes differ by at most
    one record or one undivided group at either end.  Repeated rows and null
    ids are records of their own.
    """
    records = cut_lineage(
        docs.select(
            "doc_id",
            (F.octet_length(text_or_empty()) + RECORD_BYTES).cast("long").alias("size"),
            F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
            F.xxhash64(text_or_empty()).alias("key"),
        ).withColumn("tie", F.xxhash64("doc_id", "text_crc32"))
    )
    total = records.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    bounds = splitters(records, total, ranges, ranges * SAMPLES_PER_RANGE)

    placed = records.withColumn("range", _position(bounds, F.col("key"), F.col("tie")))
    sums = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    order = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: their number is fixed by the shard count.
    before = sums.select(
        "range",
        F.coalesce(F.sum("bytes").over(order), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(order), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("range").orderBy("key", "tie", "doc_id")
    group = Window.partitionBy("range", "key")
    ordered = (
        placed.withColumn("n", F.row_number().over(inside))
        .withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("group_start", F.min(F.col("end") - F.col("size")).over(group))
        .withColumn("group_end", F.max("end").over(group))
        .join(F.broadcast(before), "range")
    )
    undivided = F.col("group_end") - F.col("group_start") <= total / shards * whole_group
    start = F.col("bytes_before") + F.when(undivided, F.col("group_start")).otherwise(F.col("end") - F.col("size"))
    numbered = cut_lineage(
        ordered.select(
            "doc_id",
            "size",
            "text_crc32",
            F.least(F.floor(start * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("n") - 1).alias("place"),
        )
    )
    first = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
