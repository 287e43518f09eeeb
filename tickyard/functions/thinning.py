"""Keep-first-then-every-timeout thinning of ordered rows, in parallel.

Within each group, the first row is kept, then the first row at least
``timeout`` after the last kept one, and so on.  This greedy rule depends on
the previous decision, so it is not a window function; it runs in Spark
tasks over rows hash-partitioned by group and sorted inside each partition,
streamed through ``mapInArrow`` in batches with the last kept time of
the current group carried from batch to batch.  No group is ever held whole
in memory, and each batch advances with binary searches, one per kept row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType


def _thin(keys: Sequence[str], time_col: str, timeout_ns: int):
    keys = list(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_kept = None, None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            t = batch[time_col].to_numpy()
            key_tuples = list(zip(*[batch[k].to_pylist() for k in keys]))
            starts = [0] + [i for i in range(1, n) if key_tuples[i] != key_tuples[i - 1]] + [n]
            keep = np.zeros(n, dtype=bool)
            for a, b in zip(starts[:-1], starts[1:]):
                seg = t[a:b]
                if key_tuples[a] == last_key:
                    i = int(np.searchsorted(seg, last_kept + timeout_ns, side="left"))
                else:
                    i = 0
                while i < len(seg):
                    keep[a + i] = True
                    last_kept = int(seg[i])
                    i = int(np.searchsorted(seg, last_kept + timeout_ns, side="left"))
                last_key = key_tuples[a]
            if keep.any():
                yield batch.filter(pa.array(keep))

    return run


def thin_by_timeout(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str, timeout_ns: int
) -> DataFrame:
    """Rows kept by the greedy timeout rule within each group of ``keys``, taken in
    ``order`` (which must start with ``time_col``)."""
    keys, order = list(keys), list(order)
    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInArrow(_thin(keys, time_col, timeout_ns), df.schema)


def _walk(keys: Sequence[str], times: str, timeout_ns: int):
    keys = list(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, due = None, 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            lists = batch[times]
            ticks, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            rows, kept = [], []
            for row, key in enumerate(zip(*[batch[k].to_pylist() for k in keys])):
                start, end = ends[row], ends[row + 1]
                if key != group:
                    group, due = key, ticks[start]
                block = ticks[start:end]
                at = int(np.searchsorted(block, due))
                while at < len(block):
                    rows.append(row)
                    kept.append(block[at])
                    due = block[at] + timeout_ns
                    at = int(np.searchsorted(block, due))
            taken = pa.array(rows, pa.int64())
            columns = [*[batch[k].take(taken) for k in keys], pa.array(kept, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*keys, times])

    return run


def thin_packed_times(df: DataFrame, keys: Sequence[str], block: str, times: str, timeout_ns: int) -> DataFrame:
    """The rule of ``thin_by_timeout`` for times that come as sorted, non-empty arrays,
    one for each ``block`` of a group.  Returns the keys with one kept time a row."""
    keys = list(keys)
    ordered = df.select(*keys, block, times).repartition(*keys).sortWithinPartitions(*keys, block)
    kept = StructType([*[df.schema[k] for k in keys], StructField(times, LongType())])
    return ordered.mapInArrow(_walk(keys, times, timeout_ns), kept)
