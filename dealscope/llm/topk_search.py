"""Exact top-k search by inner product with an impact-ordered index.

Vectors of whole numbers are kept in blocks.  For each dimension a block lists
its vectors by value: all vectors with the same value form one posting segment,
whose impact on a query is the query's component times that value.  A query
takes the segments of a block by descending impact and adds each to the scores
of its vectors.  What a vector can still gain is at most the next impact for
each dimension it has not met, and never more than that dimension gives anyone.
The vectors that can reach the highest scores are scored exactly, and the search
stops once few others can still reach the k-th best of them.  Those are scored
exactly, too.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealscope.sources.workspace import persist_and_read

BLOCK = 8_192  # vectors in an index block
QUERIES = 1_024  # queries that one task puts to a block
LEVEL = -0.01  # impact, as a share of the largest, down to which a search reads before it asks whether it may stop
RESCORED = 4  # a search stops once this part of the vectors can still be among the best
TOGETHER = 16  # dimensions whose postings are added at once


def _pack(key: tuple, table: pa.Table) -> pa.Table:
    """Lay the vectors of a block out in one row."""
    ids = table.column("id").to_numpy()
    order = np.argsort(ids, kind="stable")
    values = table.column("vector").combine_chunks()
    values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
    width = np.diff(values.offsets.to_numpy())
    flat = values.flatten().to_numpy()
    matrix = np.zeros((len(ids), int(width.max())), np.int64)
    matrix[np.repeat(np.arange(len(ids)), width), np.arange(len(flat)) - np.repeat(np.cumsum(width) - width, width)] = flat
    return pa.table({"block": [key[0].as_py()], "width": [matrix.shape[1]], "ids": [ids[order].tobytes()], "vectors": [matrix[order].tobytes()]})


class ImpactIndex:
    """Posting segments of one block: vectors with the same value in a dimension.

    Segments lie in order of dimension and value.  A dimension's segments of
    at least some impact on a query are then neighbours, so each round of a
    search reads one slice per dimension.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        n, width = vectors.shape
        order = np.argsort(vectors, axis=0, kind="stable").T
        ranked = np.take_along_axis(vectors.T, order, 1)
        self.low, self.high = ranked[:, 0], ranked[:, -1]
        self.postings = order.ravel().astype(np.uint16 if n <= 1 << 16 else np.int64)  # small ones stay in a core's cache
        starts = np.ones((width, n), bool)
        starts[:, 1:] = ranked[:, 1:] != ranked[:, :-1]
        self.starts = np.append(np.flatnonzero(starts), n * width)
        self.sizes = np.diff(self.starts)
        self.dimension, self.value = self.starts[:-1] // n, ranked.ravel()[self.starts[:-1]]

    def _read(self, segments: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """For each vector the sum of the gains of those ``segments`` that hold it."""
        total = np.zeros(len(self.vectors))
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(segments) != 1) + 1, [len(segments)]])
        begins, ends = self.starts[segments[cuts[:-1]]].tolist(), self.starts[segments[cuts[1:] - 1] + 1].tolist()
        for some in range(0, len(begins), TOGETHER):
            part = segments[cuts[some] : cuts[min(some + TOGETHER, len(begins))]]
            at = np.concatenate([self.postings[x:y] for x, y in zip(begins[some : some + TOGETHER], ends[some:], strict=False)])
            total += np.bincount(at, np.repeat(gains[part], self.sizes[part]), len(total))
        return total

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the best ``k``, ties to the earlier position."""
        n = len(self.vectors)
        members = np.arange(n)
        ends = query * self.low, query * self.high
        least, most = np.minimum(*ends), np.maximum(*ends)
        top = max(int(most.max()), -int(least.min()))
        if k < n and top and 2 * top * len(query) < 2**52:  # else doubles can't hold the sums, and all vectors are scored
            level = int(top * LEVEL)
            unread = np.clip(level - 1, least, most)  # what a dimension gives at most to a vector not met there
            impact = self.value * query[self.dimension]
            gains = (impact - unread[self.dimension]).astype(np.float64)
            bound = np.full(n, float(unread.sum()))
            for segments in (impact >= level, impact < level):
                segments = np.flatnonzero(segments & (gains != 0))
                if len(segments):
                    bound += self._read(segments, gains)
                likely = np.argpartition(bound, max(0, n - 4 * k))[-4 * k :]
                sure = np.sort(self.vectors[likely] @ query)[-k]
                members = np.flatnonzero(bound >= sure)
                if len(members) <= max(n // RESCORED, 4 * k):
                    break
        scores = self.vectors[members] @ query
        best = np.lexsort((members, -scores))[:k]
        return members[best], scores[best]


def _search(k: int) -> Callable:
    """Put a group of queries to one index block."""

    def run(batches):
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("ids", "vectors", "width", "query_ids", "queries", "query_width"))
            for ids, vectors, width, query_ids, queries, query_width in zip(*columns, strict=True):
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                vectors = np.frombuffer(vectors, np.int64).reshape(len(ids), width)
                queries = np.frombuffer(queries, np.int64).reshape(len(query_ids), query_width)
                common = min(width, query_width)  # a shorter vector has zeros for what it lacks
                index, out = ImpactIndex(np.ascontiguousarray(vectors[:, :common])), []
                for query, vector in zip(query_ids, queries, strict=True):
                    own = np.searchsorted(ids, [query, query + 1])
                    at, scores = index.search(vector[:common], k + int(own[1] - own[0]))
                    other = ids[at] != query
                    out.append((np.full(other.sum(), query), ids[at][other][:k], scores[other][:k]))
                    out[-1] = tuple(x[:k] for x in out[-1])
                columns_out = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays(columns_out, names=["query_id", "vec_id", "score"])

    return run


def top_k_by_inner_product(
    vectors: DataFrame, is_query, k: int = 20, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding", block: int = BLOCK
) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the largest inner product.

    Each component x becomes ``floor(scale * x)`` and all scores are exact
    whole numbers.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id, and a query gets all rows if there
    are fewer than ``k``.

    Vectors that are null, or hold a null or non-finite component, take no
    part, nor do rows without an id.  Rows that share the query's id are its
    own.  Of rows repeated with the same id and vector each is a candidate.
    """
    wrong = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("query"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~wrong)
    rows = rows.withColumn("vector", F.transform("vector", lambda v: F.floor(v * scale).cast("long")))
    rows = persist_and_read(rows, "search-vectors")
    asked = rows.where("query").dropDuplicates(["id"])
    sizes = [max(1, -(-df.count() // n)) for df, n in ((rows, block), (asked, QUERIES))]
    schema = "block long, width long, ids binary, vectors binary"
    packs = []
    for df, n in zip((rows, asked), sizes, strict=True):
        place = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(n)).alias("block")
        packs.append(persist_and_read(df.select("id", "vector", place).groupBy("block").applyInArrow(_pack, schema), "search-blocks"))
    queries = packs[1].toDF("part", "query_width", "query_ids", "queries")
    # every block meets every group of queries: rows of packed blocks, not of vectors
    pairs = packs[0].withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sizes[1] - 1).cast("long"))))
    pairs = pairs.join(queries, "part").repartition(sizes[0] * sizes[1], "block", "part")
    found = pairs.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
