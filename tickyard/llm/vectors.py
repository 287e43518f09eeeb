"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine reaches a limit lie within a distance epsilon.  The
vectors are turned to their principal directions and sorted by the cells of a
grid of width epsilon over the leading ones.  The sequence is cut into intervals.
Pairs of intervals whose boxes lie further apart than epsilon are skipped; the
others meet in the task of the earlier interval, which halves both again and again,
skips distant halves, and compares what is left by matrix products.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tickyard.llm.components import connected_components
from tickyard.tables import cut_lineage

LEAST = 0.93
#: Vectors that the principal directions are taken from.  They only decide how
#: much is skipped, never which links are found.
SAMPLE = 10_000
#: Leading directions that the grid has.
LEAD = 8
#: Vectors compared by one matrix product, and vectors taken from a guest interval at a time.
LEAF, CHUNK = 256, 4096
#: Most bytes of an interval, as double precision.
INTERVAL = 64 << 20
#: Keys sampled for each interval to find where intervals begin.
KEYS = 64
#: Stands for a null id, which sorts first.
NULL_ID = -(2**63)


def _units(column: pa.Array, kind: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and unit vectors of each length, without those that can't link."""
    raw = np.array([len(v) if v is not None else 0 for v in column.to_pylist()])
    for size in np.unique(raw[raw > 0]):
        rows = np.flatnonzero(raw == size)
        x = np.frombuffer(b"".join(column.take(pa.array(rows)).to_pylist()), kind).reshape(len(rows), -1).astype(float)
        fit = np.isfinite(x).all(axis=1)
        x = np.where(fit[:, None], x, 0)
        x /= np.maximum(np.abs(x).max(axis=1, keepdims=True), np.finfo(float).tiny)
        norm = np.linalg.norm(x, axis=1)
        fit = norm > 0
        yield rows[fit], x[fit] / norm[fit, None]


def _to_binary(vectors: DataFrame) -> tuple[DataFrame, str]:
    """``id, label, vector`` with the components as bytes, and their type.

    Vectors with null components, and rows without a label, are left out."""
    element = vectors.schema["embedding"].dataType.elementType
    kind, components = ("<f4", "array<float>") if isinstance(element, FloatType) else ("<f8", "array<double>")
    rows = vectors.where("label is not null and embedding is not null and not exists(embedding, x -> x is null)").select(
        F.coalesce(F.col("vec_id").cast("long"), F.lit(NULL_ID)).alias("id"), "label", F.col("embedding").cast(components).alias("vector")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v = b["vector"]
            values = v.flatten().to_numpy(zero_copy_only=False).astype(kind)
            ends = np.cumsum(v.value_lengths().to_numpy(zero_copy_only=False)) * values.itemsize
            buffers = [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(values)]
            yield pa.RecordBatch.from_arrays([b["id"], b["label"], pa.Array.from_buffers(pa.binary(), len(v), buffers)], ["id", "label", "vector"])

    label = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(run, f"id long, label {label}, vector binary"), kind


@dataclass
class _Grid:
    """Principal directions of the vectors of the commonest length, and the cell width."""

    directions: np.ndarray
    width: float

    def lead(self, x: np.ndarray) -> np.ndarray:
        """Leading coordinates; vectors of other lengths keep their first ones."""
        y = x @ self.directions if x.shape[1] == len(self.directions) else x[:, :LEAD]
        return np.pad(y, ((0, 0), (0, LEAD - y.shape[1])))

    def cell(self, lead: np.ndarray) -> np.ndarray:
        """Number of the cell; lower numbers come first by the first direction, then the second..."""
        reach = min(math.ceil(1 / self.width), 100)
        cells = np.clip(np.floor(lead / self.width), -reach, reach - 1).astype(np.int64) + reach
        return cells @ (2 * reach) ** np.arange(LEAD - 1, -1, -1)


def _fit(rows: DataFrame, kind: str, width: float) -> _Grid:
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    parts = [x for _, x in _units(sample["vector"].combine_chunks(), kind)]
    x = max(parts, key=len, default=np.zeros((1, 1)))
    _, directions = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))
    return _Grid(directions[:, ::-1][:, :LEAD], width)


class _Block:
    """Part of a sequence in grid order, with the box around its leading coordinates."""

    def __init__(self, lead: np.ndarray, low: int, high: int):
        self.low, self.high = low, high
        self.least, self.most = lead[low:high].min(axis=0), lead[low:high].max(axis=0)
        middle = (low + high) // 2
        self.halves = [_Block(lead, low, middle), _Block(lead, middle, high)] if high - low > LEAF else []


def _join(x: _Block, y: _Block, width: float) -> Iterator[tuple[slice, slice]]:
    """Pairs of leaves that may hold links; for a block with itself each pair once."""
    gap = np.maximum(0, np.maximum(x.least - y.most, y.least - x.most))
    if gap @ gap > width**2:
        return
    if not x.halves and not y.halves:
        yield slice(x.low, x.high), slice(y.low, y.high)
    elif x is y:
        a, b = x.halves
        yield from _join(a, a, width)
        yield from _join(a, b, width)
        yield from _join(b, b, width)
    elif x.high - x.low >= y.high - y.low:
        for half in x.halves:
            yield from _join(half, y, width)
    else:
        for half in y.halves:
            yield from _join(x, half, width)


def _unite(up: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Joins the groups of ``i`` and ``j``.  ``up`` holds the first place of each place's group."""
    while True:
        a, b = up[i], up[j]
        new = a != b
        if not new.any():
            return
        i, j, a, b = i[new], j[new], a[new], b[new]
        np.minimum.at(up, np.maximum(a, b), np.minimum(a, b))
        while True:
            onward = up[up]
            if (onward == up).all():
                break
            up[:] = onward


class _Home:
    """The vectors of an interval that share label and length, and their links so far."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, grid: _Grid, least: float):
        self.ids, self.x, self.grid, self.least = ids, x, grid, least
        lead = grid.lead(x)
        self.tree = _Block(lead, 0, len(ids))
        self.up, self.count = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        self._meet(self.tree, self.ids, self.x, self.up, self.count, 0)

    def _meet(self, tree: _Block, ids: np.ndarray, x: np.ndarray, up: np.ndarray, count: np.ndarray, shift: int) -> None:
        # A little more than epsilon: boxes are rounded, cosines decide.
        for a, b in _join(self.tree, tree, self.grid.width + 1e-9):
            near = (self.x[a] @ x[b].T >= self.least) & (self.ids[a, None] != ids[b])
            if not near.any():
                continue
            self.count[a] += near.sum(axis=1)
            if tree is not self.tree or a != b:
                count[b] += near.sum(axis=0)
            i, j = np.nonzero(near & (up[a, None] != up[shift + b.start : shift + b.stop]))
            _unite(up, i + a.start, j + b.start + shift)

    def visit(self, ids: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Links of guests: their ids, the id of a linked vector here, and the number of links."""
        up = np.concatenate([self.up, np.arange(len(ids)) + len(self.ids)])
        count = np.zeros(len(ids), np.int64)
        self._meet(_Block(self.grid.lead(x), 0, len(ids)), ids, x, up, count, len(self.ids))
        self.up = up[: len(self.ids)]
        linked = np.flatnonzero(count)
        return ids[linked], self.ids[up[linked + len(self.ids)]], count[linked]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        linked = np.flatnonzero(self.count)
        return self.ids[linked], self.ids[self.up[linked]], self.count[linked]


def _compare(batches: Iterator[pa.RecordBatch], kind: str, grid: _Grid, least: float) -> Iterator[pa.RecordBatch]:
    """Joins intervals with themselves and with their guests.

    Rows come by ``home``, own rows before guests, then by label, and in grid order."""

    def rows() -> Iterator[tuple[tuple, int, bytes]]:
        last = None
        for b in batches:
            for home, guest, label, size, key, vector in zip(*(b[c].to_pylist() for c in ("home", "guest", "label", "size", "id", "vector"))):
                row = ((home, guest, label, size), key, vector)
                if row != last:  # exact repeats of a row count once
                    yield row
                last = row

    def blocks() -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
        held: list[tuple[int, bytes]] = []
        place = None
        for at, key, vector in rows():
            if held and (at != place or at[1] and len(held) == CHUNK):
                yield place, *stacked(held)
                held = []
            place = at
            held.append((key, vector))
        if held:
            yield place, *stacked(held)

    def stacked(held: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
        ((_, x),) = _units(pa.array([v for _, v in held], pa.binary()), kind)
        return np.array([k for k, _ in held]), x

    def batch(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["a", "b", "n"])

    here, homes = None, {}
    for (home, guest, *sort), ids, x in blocks():
        if home != here:
            for h in homes.values():
                yield batch(h.links())
            here, homes = home, {}
        if not guest:
            homes[tuple(sort)] = _Home(ids, x, grid, least)
        else:
            yield batch(homes[tuple(sort)].visit(ids, x))
    for h in homes.values():
        yield batch(h.links())


def vector_links(vectors: DataFrame, least: float = LEAST) -> DataFrame:
    """``a, b, n``: vector ``a`` has ``n`` links to others in one comparison of intervals,
    and ``b`` is one that it is connected with there.  Sums of ``n`` are numbers of links;
    the pairs connect exactly what links connect."""
    rows, kind = _to_binary(vectors)
    size = F.length("vector")
    total = rows.agg(F.count("*"), F.sum(size)).first()
    grid = _fit(rows, kind, math.sqrt(2 - 2 * least))
    # A task's work is its interval times what comes to it, so both grow with the root of the table.
    doubles = (total[1] or 0) * 8 // np.dtype(kind).itemsize
    count = max(math.ceil(math.sqrt(total[0]) / 16), math.ceil(doubles / INTERVAL), 1)

    def place(batches: Iterator[pa.RecordBatch], edges: list[tuple]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, x in _units(b["vector"], kind):
                lead = grid.lead(x)
                part = b.take(pa.array(at))
                cells = grid.cell(lead).tolist()
                keys = zip(part["label"].to_pylist(), [x.shape[1]] * len(at), cells, part["id"].to_pylist())
                home = pa.array([bisect_right(edges, k) for k in keys], pa.int32())
                sizes = pa.array(np.full(len(at), x.shape[1], np.int32))
                yield pa.RecordBatch.from_arrays(
                    [home, part["label"], sizes, pa.array(cells, pa.int64()), part["id"], part["vector"], pa.array(list(lead), pa.list_(pa.float64()))],
                    ["home", "label", "size", "cell", "id", "vector", "lead"],
                )

    label = rows.schema["label"].dataType.simpleString()
    schema = f"home int, label {label}, size int, cell long, id long, vector binary, lead array<double>"
    every = max(total[0] // (count * KEYS), 1)
    sampled = rows.where(F.pmod(F.xxhash64("id", "vector"), F.lit(every)) == 0) if count > 1 else rows.limit(0)
    keys = sorted(map(tuple, sampled.mapInArrow(lambda b: place(b, []), schema).select("label", "size", "cell", "id").collect()))
    edges = [keys[len(keys) * i // count] for i in range(1, count)] if keys else []
    placed = rows.mapInArrow(lambda b: place(b, edges), schema)

    sort = ["label", "size"]
    boxes = placed.groupBy("home", *sort).agg(*(f(F.col("lead")[k]).alias(f"{n}{k}") for k in range(LEAD) for n, f in (("low", F.min), ("high", F.max))))
    other = boxes.select(F.col("home").alias("host"), *sort, *(F.col(f"{n}{k}").alias(f"host_{n}{k}") for k in range(LEAD) for n in ("low", "high")))
    gaps = [F.greatest(F.lit(0.0), F.col(f"low{k}") - F.col(f"host_high{k}"), F.col(f"host_low{k}") - F.col(f"high{k}")) for k in range(LEAD)]
    close = sum((g * g for g in gaps), F.lit(0.0)) <= (grid.width + 1e-9) ** 2
    hosts = boxes.join(other, sort).where((F.col("host") < F.col("home")) & close).groupBy("home", *sort).agg(F.collect_list("host").alias("hosts"))

    own = F.col("home")
    sent = placed.drop("lead").join(hosts, ["home", *sort], "left").select(
        F.explode(F.concat(F.array(own), F.coalesce("hosts", F.array().cast("array<int>")))).alias("host"), own.alias("from"), *sort, "cell", "id", "vector"
    )
    dealt = sent.select(F.col("host").alias("home"), (F.col("host") != F.col("from")).alias("guest"), *sort, "cell", "id", "vector")
    dealt = dealt.repartitionById(count, F.col("home")).sortWithinPartitions("home", "guest", *sort, "cell", "id", "vector")
    return dealt.mapInArrow(lambda b: _compare(b, kind, grid, least), "a long, b long, n long")


def near_vectors(vectors: DataFrame, least: float = LEAST) -> DataFrame:
    """Links and groups of the vectors of ``vec_id, embedding, label``.

    Vectors link if their labels are equal and not null, they have the same length,
    and their cosine in double precision is ``least`` or more.  Null and zero vectors
    and those with null or non-finite components link with nothing.  Returns for every row

    - ``vec_id``;
    - ``n_links``, the number of other vectors that it links with;
    - ``component_id``, the smallest id that can be reached by links;
    - ``kept``, whether that is its own.

    Exact repeats of a row count once.  Rows that share an id but differ don't link
    with each other; their links count together.  A null id is an id that sorts first.
    """
    links = cut_lineage(vector_links(vectors, least))
    counts = links.groupBy("a").agg(F.sum("n").alias("n_links"))
    groups = connected_components(links.select("a", "b"))
    found = counts.join(groups, counts["a"] == groups["node"], "left").select("a", "n_links", F.coalesce("root", "a").alias("root"))
    key = F.coalesce(F.col("vec_id").cast("long"), F.lit(NULL_ID))
    root = F.when(F.col("root") != NULL_ID, F.col("root"))
    component = F.when(F.col("a").isNull(), F.col("vec_id")).otherwise(root).cast("long")
    return vectors.select("vec_id", key.alias("key")).join(found, F.col("key") == F.col("a"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )
