"""Per-symbol state carried across micro-batches.

* ``stream_vwap_state``: the trailing window of each symbol, kept in state as
  the rows received within ``window`` of the symbol's newest receive stamp
  (older rows can never fall inside a later window, since the as-of time
  only grows).  Each micro-batch writes the updated symbols' windows as
  snapshots; ``vwap_from_snapshots`` answers for any as-of time from the
  newest snapshot of each symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from tickyard.operators.trades import DEFAULT_WINDOW_NS, MIN_VALID_TRADES

# -- trailing VWAP -----------------------------------------------------------------

VWAP_STATE = StructType(
    [
        StructField("ns", ArrayType(LongType())),
        StructField("price", ArrayType(DoubleType())),
        StructField("qty", ArrayType(DoubleType())),
    ]
)
VWAP_SNAPSHOT = StructType(
    [
        StructField("sym", StringType()),
        StructField("maxNs", LongType()),
        StructField("ns", ArrayType(LongType())),
        StructField("price", ArrayType(DoubleType())),
        StructField("qty", ArrayType(DoubleType())),
    ]
)


def _vwap_step(window_ns: int):
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.exists:
            ns0, p0, q0 = state.get
            ns = [np.asarray(ns0, dtype=np.int64)]
            price = [np.asarray(p0, dtype=np.float64)]
            qty = [np.asarray(q0, dtype=np.float64)]
        else:
            ns, price, qty = [], [], []
        for pdf in batches:
            ns.append(pdf["fhRecvTimeUtcNs"].to_numpy(dtype=np.int64))
            price.append(pdf["price"].to_numpy(dtype=np.float64))
            qty.append(pdf["qty"].to_numpy(dtype=np.float64))
        all_ns = np.concatenate(ns) if ns else np.zeros(0, dtype=np.int64)
        all_p = np.concatenate(price) if price else np.zeros(0)
        all_q = np.concatenate(qty) if qty else np.zeros(0)
        newest = int(all_ns.max()) if len(all_ns) else 0
        keep = all_ns >= newest - window_ns
        all_ns, all_p, all_q = all_ns[keep], all_p[keep], all_q[keep]
        state.update((all_ns.tolist(), all_p.tolist(), all_q.tolist()))
        yield pd.DataFrame(
            {"sym": [key[0]], "maxNs": [newest], "ns": [all_ns.tolist()], "price": [all_p.tolist()], "qty": [all_q.tolist()]}
        )

    return step


def stream_vwap_state(trades_stream: DataFrame, window_ns: int = DEFAULT_WINDOW_NS) -> DataFrame:
    """Per-symbol window snapshots of a trades stream (update mode)."""
    return (
        trades_stream.select("sym", "fhRecvTimeUtcNs", "price", "qty")
        .groupBy("sym")
        .applyInPandasWithState(_vwap_step(window_ns), VWAP_SNAPSHOT, VWAP_STATE, "update", "NoTimeout")
    )


def write_snapshots(snapshots: DataFrame, path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append each micro-batch's snapshots, tagged with the batch id, to ``path``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batchId", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return (
        snapshots.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def vwap_from_snapshots(
    spark: SparkSession,
    path: str,
    window_ns: int = DEFAULT_WINDOW_NS,
    as_of=None,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Trailing VWAP per symbol from the newest snapshot of each symbol.

    A replayed micro-batch writes identical snapshots again, so taking the
    newest batch per symbol is idempotent.  ``symbols`` adds symbols known
    from elsewhere (for example stored history) with empty windows.
    """
    snaps = spark.read.schema(
        StructType(list(VWAP_SNAPSHOT.fields) + [StructField("batchId", LongType())])
    ).parquet(path)
    latest = snaps.groupBy("sym").agg(F.max_by(F.struct("maxNs", "ns", "price", "qty"), F.col("batchId")).alias("s"))
    t_as_of = latest.select(F.max("s.maxNs")).scalar() if as_of is None else F.lit(int(as_of))
    rows = latest.select("sym", F.explode(F.arrays_zip("s.ns", "s.price", "s.qty")).alias("r")).select(
        "sym", F.col("r.ns").alias("ns"), F.col("r.price").alias("price"), F.col("r.qty").alias("qty")
    )
    inw = (F.col("ns") >= t_as_of - F.lit(window_ns)) & (F.col("ns") <= t_as_of)
    agg = rows.where(inw).groupBy("sym").agg(
        F.count(F.lit(1)).alias("tradeCount"),
        F.sum("qty").alias("totalQty"),
        F.sum(F.col("price") * F.col("qty")).alias("_pq"),
    )
    keys = latest.select("sym")
    if symbols is not None:
        keys = keys.unionByName(symbols.select("sym")).distinct()
    j = keys.join(agg, "sym", "left")
    count = F.coalesce(F.col("tradeCount"), F.lit(0).cast("long"))
    total = F.coalesce(F.col("totalQty"), F.lit(0.0))
    return j.select(
        "sym",
        F.when(total > 0, F.col("_pq") / total).alias("vwap"),
        total.alias("totalQty"),
        count.alias("tradeCount"),
        (count > MIN_VALID_TRADES).alias("isValid"),
    )
