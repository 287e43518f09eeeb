"""Exact rank percentiles.

The percentile of ``p`` over ``n`` non-null values is the value at zero-based
index ``floor(p * (n - 1) + 0.5)``, clamped to ``[0, n - 1]``, of the values
sorted ascending, returned as a double and null when ``n = 0``.  It is neither
interpolated nor the nearest-rank ``ceil(p * n)`` rule: on 1..12 it gives
p50 = 7 and p95 = 11.  No Spark built-in computes it, so two strategies are
offered:

* ``sorted_percentile`` / ``collect_sorted`` for groups whose size is bounded
  by construction (a five-second bucket of one symbol holds at most the feed's
  rate times five seconds).  One aggregation, one sort per group and metric.
* ``exact_percentiles`` for groups without such a bound (a symbol over a whole
  table, where one symbol may hold a third of all rows).  Values are
  pre-aggregated to (group, value, count), range-partitioned so a hot group is
  spread over many tasks, ranked with running counts inside each range
  partition plus per-partition offsets, and the target rank is picked with one
  more aggregation.  No task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_index(p: float, n: Column) -> Column:
    """Zero-based index floor(p * (n - 1) + 0.5) clamped to [0, n - 1]."""
    raw = F.floor(F.lit(float(p)) * (n - F.lit(1)).cast("double") + F.lit(0.5)).cast("long")
    return F.least(F.greatest(raw, F.lit(0).cast("long")), n - F.lit(1))


def collect_sorted(c: Column) -> Column:
    """Ascending array of the non-null values of ``c`` in the group (bounded groups only)."""
    return F.array_sort(F.collect_list(c))


def sorted_percentile(sorted_values: Column, p: float) -> Column:
    """Rank percentile read from an ascending array; null for an empty array."""
    n = F.size(sorted_values).cast("long")
    return F.when(n > 0, F.element_at(sorted_values, (rank_index(p, n) + 1).cast("int")).cast("double"))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    ps: dict[str, float],
    count_name: str = "n",
) -> DataFrame:
    """Exact rank percentiles of ``value`` per group of ``keys``, safe for hot groups.

    Returns one row per group with at least one non-null value: the keys, the
    non-null count ``count_name`` and one double column per entry of ``ps``.
    """
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    vals = (
        df.select(*keys, v.cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranged = vals.repartitionByRange(*keys, "_v").withColumn("_p", F.spark_partition_id())
    # running counts inside each range partition; (partition, keys) keeps a hot
    # group spread over as many tasks as the range partitioning gave it
    within = Window.partitionBy("_p", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_cum", F.sum("_c").over(within))

    totals = ranged.groupBy(*keys, "_p").agg(F.sum("_c").alias("_pc"))
    offsets = totals.select(
        *[F.col(k).alias(f"_o_{i}") for i, k in enumerate(keys)],
        F.col("_p").alias("_o_p"),
        (F.sum("_pc").over(Window.partitionBy(*keys).orderBy("_p")) - F.col("_pc")).alias("_off"),
        F.sum("_pc").over(Window.partitionBy(*keys)).alias("_n"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_o_{i}")) for i, k in enumerate(keys)] + [F.col("_p") == F.col("_o_p")]
    ranked = local.join(offsets, cond).select(
        *keys,
        "_v",
        (F.col("_off") + F.col("_cum") - F.col("_c")).alias("_lo"),
        (F.col("_off") + F.col("_cum")).alias("_hi"),
        "_n",
    )
    picks = []
    for name, p in ps.items():
        idx = rank_index(p, F.col("_n"))
        picks.append(F.max(F.when((idx >= F.col("_lo")) & (idx < F.col("_hi")), F.col("_v"))).alias(name))
    return ranked.groupBy(*keys).agg(F.max("_n").alias(count_name), *picks)
