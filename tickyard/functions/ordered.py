"""Order-dependent helpers that stay parallel when one key is hot.

A plain ``lag`` over ``Window.partitionBy("sym")`` sends every row of a symbol
to one task, and a window without a partition key sends the whole table to
one task.  These helpers split each partition key into time blocks, compute
the order-dependent value inside each block, and carry the last row of each
block into the next through a small per-block summary table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickyard.functions.timecols import NS_PER_MIN, floor_div

DEFAULT_BLOCK_NS = NS_PER_MIN


def _block(ns_col: str, block_ns: int) -> Column:
    return floor_div(ns_col, block_ns)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    ns_col: str = "fhRecvTimeUtcNs",
    block_ns: int = DEFAULT_BLOCK_NS,
    prefix: str = "prev_",
    block_col: str | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row.

    Rows are ordered by ``order`` within each group of ``keys`` (which may be
    empty for one global order).  ``order`` must start with ``ns_col`` so that
    time blocks preserve the order.  The first row of a group gets nulls.
    ``block_col`` names an existing block column to reuse, so consecutive
    helpers share one partitioning instead of shuffling again.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    d = df.withColumn("_blk", F.col(block_col) if block_col else _block(ns_col, block_ns))
    w = Window.partitionBy(*keys, "_blk").orderBy(*order)
    d = d.select(
        "*",
        *[F.lag(c).over(w).alias(prefix + c) for c in carry],
        F.row_number().over(w).alias("_rn"),
    )
    last = d.groupBy(*keys, "_blk").agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), F.struct(*order)).alias("_last")
    )
    wl = Window.partitionBy(*keys).orderBy("_blk")
    handoff = last.select(*keys, "_blk", F.lag("_last").over(wl).alias("_carry"))
    d = d.join(handoff, [*keys, "_blk"], "left")
    return d.select(
        *[c for c in df.columns],
        *[
            F.when(F.col("_rn") == 1, F.col("_carry")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
            for c in carry
        ],
    )


def running_count(
    df: DataFrame,
    flag: str,
    order: Sequence[str],
    out: str,
    ns_col: str = "fhRecvTimeUtcNs",
    block_ns: int = DEFAULT_BLOCK_NS,
) -> DataFrame:
    """Global running count of rows with ``flag`` true, up to and including each row
    (rows equal in ``order`` share a value), without a single-task window."""
    order = list(order)
    d = df.withColumn("_blk", _block(ns_col, block_ns))
    w = Window.partitionBy("_blk").orderBy(*order)
    d = d.withColumn("_in", F.sum(F.col(flag).cast("long")).over(w))
    per_block = d.groupBy("_blk").agg(F.sum(F.col(flag).cast("long")).alias("_bt"))
    before = per_block.select(
        "_blk",
        F.coalesce(
            F.sum("_bt").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long"),
        ).alias("_before"),
    )
    d = d.join(before, "_blk", "left")
    return d.select(*df.columns, (F.col("_before") + F.col("_in")).alias(out))


def blocked_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Sequence[Column],
    out: str,
) -> DataFrame:
    """Number rows 1, 2, 3, ... within each group of ``keys`` in ``order``.

    ``block`` are expressions that rise with ``order`` (for example the
    session and the offset divided by a block size).  Rows are numbered inside
    each block, and each block starts after the counts of the blocks before
    it, so no task holds a whole group.
    """
    keys, order = list(keys), list(order)
    names = [f"_b{i}" for i in range(len(block))]
    d = df.select("*", *[b.alias(n) for b, n in zip(block, names)])
    w = Window.partitionBy(*keys, *names).orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w))
    counts = d.groupBy(*keys, *names).agg(F.count(F.lit(1)).alias("_bc"))
    prior = counts.select(
        *keys,
        *names,
        F.coalesce(
            F.sum("_bc").over(Window.partitionBy(*keys).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long"),
        ).alias("_prior"),
    )
    d = d.join(prior, [*keys, *names], "left")
    return d.select(*df.columns, (F.col("_prior") + F.col("_rn")).cast("long").alias(out))


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    ns_col: str = "fhRecvTimeUtcNs",
    block_ns: int = DEFAULT_BLOCK_NS,
    block_col: str | None = None,
) -> DataFrame:
    """``out`` = the last non-null ``value`` at or before each row in ``order`` per ``keys``.

    Inside a block this is ``last(ignorenulls)``; rows before the block's
    first non-null value take the last non-null value of earlier blocks.
    ``block_col`` names an existing block column to reuse.
    """
    keys, order = list(keys), list(order)
    d = df.withColumn("_blk", F.col(block_col) if block_col else _block(ns_col, block_ns))
    w = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in", F.last(value, ignorenulls=True).over(w))
    last = d.groupBy(*keys, "_blk").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_bl")
    )
    wl = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    handoff = last.select(*keys, "_blk", F.last("_bl", ignorenulls=True).over(wl).alias("_carry"))
    d = d.join(handoff, [*keys, "_blk"], "left")
    return d.select(*df.columns, F.coalesce(F.col("_in"), F.col("_carry")).alias(out))


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    totals: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Running totals along ``order`` within each group of ``keys``, inclusive of
    the current row; ``totals`` lists (value column, "sum" or "max", output).

    ``block`` must rise with ``order`` (for example the day of a bucket).  Each
    block computes its own running values in one window pass, and the totals
    of earlier blocks come from one per-block summary, so a long group spreads
    over many tasks and the input is read once.
    """
    keys = list(keys)
    fns = {"sum": F.sum, "max": F.max}
    for _, how, _ in totals:
        if how not in fns:
            raise ValueError("totals must use 'sum' or 'max'")
    d = df.withColumn("_blk", block)
    w = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.select("*", *[fns[how](value).over(w).alias(f"_in_{out}") for value, how, out in totals])
    per_block = d.groupBy(*keys, "_blk").agg(*[fns[how](value).alias(f"_bt_{out}") for value, how, out in totals])
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select(
        *keys, "_blk", *[fns[how](f"_bt_{out}").over(earlier).alias(f"_before_{out}") for _, how, out in totals]
    )
    d = d.join(before, [*keys, "_blk"], "left")
    outs = []
    for _, how, out in totals:
        inside, prior = F.col(f"_in_{out}"), F.col(f"_before_{out}")
        outs.append((F.coalesce(prior, F.lit(0)) + inside if how == "sum" else F.greatest(prior, inside)).alias(out))
    return d.select(*df.columns, *outs)


def as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    at: Column,
    order: Sequence[str],
    out: str,
    block_ns: int = DEFAULT_BLOCK_NS,
) -> DataFrame:
    """Every row of ``left`` with the latest row of ``right`` at or before time ``at``.

    ``right`` is ordered by ``order``, whose first column is its time in epoch
    nanoseconds; ``at`` is a time of the left row.  The match, however old, is added
    as the struct ``out`` (null if there is none).  Both sides are laid on one time
    line per key and matched block by block, so neither side is broadcast and a
    busy key spreads over its blocks.
    """
    keys = list(keys)
    ties = [F.col(c) for c in order[1:]]
    right_rows = right.select(
        *keys, F.col(order[0]).alias("_at"), F.lit(0).alias("_side"), F.struct(F.lit(0), *ties).alias("_tie"), F.struct("*").alias("_right")
    )
    left_rows = left.select(*keys, at.alias("_at"), F.lit(1).alias("_side"), F.struct("*").alias("_left"))
    line = right_rows.unionByName(left_rows, allowMissingColumns=True)
    matched = fill_forward(line, keys, ["_at", "_side", "_tie"], "_right", "_match", ns_col="_at", block_ns=block_ns)
    return matched.where("_side = 1").select("_left.*", F.col("_match").alias(out))
