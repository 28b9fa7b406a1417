"""Near-duplicate vectors by cross-polytope hashing.

A random rotation (sign flips and fast Hadamard transforms) turns each unit
vector; its largest coordinate, with the sign, is its hash.  Close vectors
mostly share it, and each vector also enters the buckets of its next largest
coordinates (multiprobe).  In a bucket all pairs are compared exactly, by
matrix products; only verified links leave the task, as counts and as the few
edges that join each group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.components import connected_components, forest
from dealscope.sources.workspace import persist_and_read

TABLES = 8  # independent rotations
PROBES = 2  # buckets that a vector enters in each
TILE = 4_096  # vectors compared with each other in one task at most


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; its length is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def polytope_hashes(unit: np.ndarray, tables: int, probes: int, folds: int) -> np.ndarray:
    """Bucket numbers of unit vectors: rows x tables x probes, the best first.

    ``folds`` rotations are combined in a number, so that buckets stay small
    when there are many vectors.  Further probes change the fold whose next
    coordinate is nearest to its largest.
    """
    n = 1 << max(1, (unit.shape[1] - 1).bit_length())
    draw = np.random.Generator(np.random.PCG64(5))
    padded = np.zeros((len(unit), n))
    padded[:, : unit.shape[1]] = unit
    out = np.zeros((len(unit), tables, probes), np.int64)
    depth = min(probes, n)
    for table in range(tables):
        best, gaps = [], []
        for _ in range(folds):
            x = padded
            for _ in range(3):
                x = hadamard(x * draw.choice([-1.0, 1.0], n))
            size = np.abs(x)
            top = np.argsort(-size, axis=1, kind="stable")[:, :depth]
            best.append(top * 2 + (np.take_along_axis(x, top, 1) < 0))
            ranked = np.take_along_axis(size, top, 1)
            gaps.append(ranked[:, :1] - ranked)
        first = np.stack([b[:, 0] for b in best], 1)
        weight = (2 * n) ** np.arange(folds)
        base = first @ weight
        changes = np.concatenate([(b - b[:, :1]) * w for b, w in zip(best, weight, strict=True)], 1)
        order = np.argsort(np.concatenate(gaps, 1), axis=1, kind="stable")
        # every fold's own first place changes nothing: keep one of them
        order = order[:, folds - 1 : folds - 1 + probes]
        found = base[:, None] + np.take_along_axis(changes, order, 1)
        out[:, table, : found.shape[1]] = found
        out[:, table, found.shape[1] :] = found[:, :1]
        out[:, table, 0] = base
    return out


def unit_vectors(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, safe for very large and very small values."""
    x = x.astype(np.float64)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hash_rows(tables: int, probes: int, folds: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack each vector and find all its buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            width = np.diff(vectors.offsets.to_numpy())
            values = vectors.flatten().to_numpy(zero_copy_only=False)
            for size in np.unique(width):
                rows = np.flatnonzero(width == size)
                raw = values[np.repeat(width == size, width)].reshape(len(rows), size)
                hashes = polytope_hashes(unit_vectors(raw), tables, probes, folds)
                places = (hashes * tables + np.arange(tables)[:, None]).reshape(len(rows), -1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows)),
                        pa.array([int(size)] * len(rows), pa.int32()),
                        pa.array([row.tobytes() for row in raw], pa.binary()),
                        pa.array([row.tobytes() for row in hashes], pa.binary()),
                        pa.array([np.unique(row) for row in places], pa.list_(pa.int64())),
                    ],
                    names=["key", "width", "vector", "hashes", "places"],
                )

    return run


def _compare(least: float, tables: int, probes: int, kind: type) -> Callable[[tuple, pa.Table], pa.Table]:
    """Find the links of a bucket, or of two tiles of a large bucket."""

    def run(group: tuple, table: pa.Table) -> pa.Table:
        place, low, high = (group[i].as_py() for i in (2, 3, 4))
        number, place = divmod(place, tables)
        keys, copies = table.column("key").to_numpy(), table.column("copies").to_numpy()
        x = unit_vectors(np.frombuffer(b"".join(table.column("vector").to_pylist()), kind).reshape(len(keys), -1))
        hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.int64).reshape(len(keys), tables, probes)
        tile = table.column("tile").to_numpy()
        links, edges = np.zeros(len(keys), np.int64), [np.zeros((2, 0), np.int64)]
        for at in range(0, len(keys), 512):
            i, j = np.nonzero(x[at : at + 512] @ x.T >= least)
            i += at
            # each pair once: here only if no earlier table and no smaller bucket number of this one has it
            keep = (keys[i] < keys[j]) & ((tile[i] != tile[j]) if low != high else True)
            i, j = i[keep], j[keep]
            for part in range(0, len(i), 1 << 16):
                a, b = i[part : part + (1 << 16)], j[part : part + (1 << 16)]
                new = np.ones(len(a), bool)
                for t in range(place + 1):
                    same = hashes[a, t][:, :, None] == hashes[b, t][:, None, :]
                    if t == place:
                        same &= hashes[a, t][:, :, None] < number
                    new &= ~same.any((1, 2))
                a, b = a[new], b[new]
                links += np.bincount(a, copies[b], len(keys)).astype(np.int64) + np.bincount(b, copies[a], len(keys)).astype(np.int64)
                edges.append(np.stack(forest(keys[a], keys[b])))
        src, dst = forest(*np.concatenate(edges, 1))
        some = np.flatnonzero(links)
        return pa.table(
            {"key": np.concatenate([keys[some], src]), "links": np.concatenate([links[some], np.zeros(len(src), np.int64)])}
            | {"other": pa.array(np.concatenate([np.zeros(len(some), np.int64), dst]), mask=np.arange(len(some) + len(src)) < len(some))}
        )

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    least: float = 0.98,
    tables: int = TABLES,
    probes: int = PROBES,
    tile: int = TILE,
) -> DataFrame:
    """Link vectors of the same label whose cosine is ``least`` or more.

    Returns one row per input row: the id column, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable by links, its own
    included) and ``kept`` (whether that is the row's own id).

    Cosines are taken in double precision, so no reported link is below the
    threshold.  Candidates come from hashing and a link can be missed with a
    small chance, which more ``tables`` or ``probes`` reduce.  Vectors that are
    null, empty or zero, that hold a null or non-finite component, or whose
    label is null link with nothing, as do vectors of different lengths.
    Equal vectors are hashed once and counted as often as they occur.  A null
    id stays null and never names a group unless the whole group has none.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    )
    single = rows.schema["vector"].dataType.elementType.typeName() == "float"
    if not single:
        rows = rows.withColumn("vector", F.col("vector").cast("array<double>"))
    wrong = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col("label").isNotNull() & (F.size("vector") > 0) & ~wrong & F.exists("vector", lambda v: v != 0)
    key = F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "vector"))
    rows = rows.withColumn("key", key)
    distinct = rows.where("key is not null").groupBy("key").agg(
        F.first("label").cast("string").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("least_id")
    )
    distinct = persist_and_read(distinct, "vectors")
    count = distinct.count()
    folds = 1 + max(0, int(np.log2(max(1, count / (1 << 22))) // 7))
    packed = distinct.select("key", "vector").mapInArrow(
        _hash_rows(tables, probes, folds), "key long, width int, vector binary, hashes binary, places array<long>"
    )
    packed = persist_and_read(packed.join(distinct.select("key", "label", "copies"), "key"), "vector-hashes")
    group = ["label", "width", "place"]
    places = packed.select("key", "label", "width", F.explode("places").alias("place"))
    tiles = places.groupBy(group).count().where(F.col("count") > 1)
    tiles = tiles.select(*group, F.ceil(F.col("count") / tile).cast("int").alias("tiles"))
    placed = packed.withColumn("place", F.explode("places")).drop("places").join(tiles, group)
    placed = placed.withColumn("tile", F.pmod(F.xxhash64("key", F.lit(1)), F.col("tiles")).cast("int"))
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    placed = placed.withColumns({"low": F.least("tile", "with"), "high": F.greatest("tile", "with")}).drop("with", "tiles")
    compare = _compare(least, tables, probes, np.float32 if single else np.float64)
    found = persist_and_read(placed.groupBy(*group, "low", "high").applyInArrow(compare, "key long, links long, other long"), "vector-links")
    links = found.where("other is null").groupBy("key").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other is not null").select(F.col("key").alias("src"), F.col("other").alias("dst")))
    keyed = distinct.select("key", "copies", "least_id").join(links, "key", "left").join(groups.toDF("key", "component"), "key", "left")
    keyed = keyed.withColumn("component", F.coalesce("component", "key"))
    named = keyed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    keyed = keyed.join(named, "component").select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.select("id", "key").join(keyed, "key", "left")
    component = F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
