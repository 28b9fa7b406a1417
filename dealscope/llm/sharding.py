"""Shards of near-equal size that keep equal texts together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealscope.sources.workspace import persist_and_read

CELL_BITS = 17  # texts fall into this many bits of cells by hash; equal texts share a cell
SLOT_ROWS = 100_000  # rows that one task numbers
ROW_BYTES = 16  # stored besides the text


def _cuts(prefix: np.ndarray, begin: int, capacity: int, most: int) -> list[int]:
    """Fill shards greedily from ``begin`` on; ``prefix`` holds running sums from 0."""
    cuts, n = [begin], len(prefix) - 1
    while cuts[-1] < n and len(cuts) <= most:
        cuts.append(int(np.searchsorted(prefix, prefix[cuts[-1]] + capacity, "right")) - 1)
        if cuts[-1] == cuts[-2]:
            return [*cuts, -1]  # one group is larger than the capacity
    return cuts


def _fits(prefix: np.ndarray, begin: int, capacity: int, shards: int) -> bool:
    return _cuts(prefix, begin, capacity, shards)[-1] == len(prefix) - 1


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """First group of each shard, so that the largest of the contiguous shards is as small as possible.

    The smallest capacity that suffices is found by bisection, each try filled
    greedily.  Within that capacity every cut lies as near to an equal share
    of what is left as the later shards allow.
    """
    prefix = np.concatenate([[0], np.cumsum(sizes)])
    low, high = max(int(max(sizes, default=0)), -(-int(prefix[-1]) // shards)), int(prefix[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fits(prefix, 0, middle, shards) else (middle + 1, high)
    cuts = [0]
    for left in range(shards, 1, -1):
        begin = cuts[-1]
        share = prefix[begin] + (prefix[-1] - prefix[begin]) / left
        most = int(np.searchsorted(prefix, prefix[begin] + low, "right")) - 1
        at = int(np.searchsorted(prefix, share))
        at -= at > begin and share - prefix[at - 1] <= prefix[min(at, len(sizes))] - share
        at = min(max(at, begin + 1), most)
        while at < most and not _fits(prefix, at, low, left - 1):
            at += 1
        cuts.append(at)
    return cuts


def shard_of_cells(cells: np.ndarray, sizes: np.ndarray, shards: int) -> tuple[dict[int, int], list[int], int]:
    """Shards for cells in ascending order: cells with one of their own, the others' first cells, and their first shard.

    A cell that outweighs an equal share (a text with very many copies) fills a
    shard alone; the rest is cut into contiguous runs.
    """
    light = np.ones(len(cells), bool)
    while True:
        alone = len(cells) - int(light.sum())
        share = sizes[light].sum() / max(1, shards - alone)
        heavy = light & (sizes > share)
        if not heavy.any() or alone + int(heavy.sum()) >= shards:
            break
        light &= ~heavy
    alone = {int(c): i for i, c in enumerate(cells[~light])}
    rest = cells[light]
    cuts = minimax_cuts(sizes[light], shards - len(alone))
    ends = int(cells[-1]) + 1 if len(cells) else 0
    return alone, [int(rest[c]) if c < len(rest) else ends for c in cuts], len(alone)


def assign_shards(docs: DataFrame, shards: int = 40, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of near-equal bytes; rows with equal texts stay together.

    Returns per row: the id column, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``law`` (``bytes``), ``shard`` (from 0), ``slot`` (from 0
    without gaps in each shard) and ``grown_shard`` (null under this law).

    Null texts have size 16 and no checksum, and stay together.  Repeated rows
    all get a slot of their own.  Texts are grouped by hash into a fixed number
    of cells, so the sizes that the cuts are made from are bounded.
    """
    text = F.col(text_column)
    rows = docs.select(
        F.col(id_column),
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).cast("long").alias("cell"),
    )
    totals = rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy("cell").toArrow()
    cells, sizes, counts = (totals.column(k).to_numpy() for k in ("cell", "size", "rows"))
    alone, first_cells, first_shard = shard_of_cells(cells, sizes, shards)
    cuts = F.array(*(F.lit(c).cast("long") for c in first_cells))
    shard = F.size(F.filter(cuts, lambda c: c <= F.col("cell"))) - 1 + first_shard
    if alone:
        own = F.create_map(*(F.lit(x) for pair in alone.items() for x in pair))
        shard = F.coalesce(F.try_element_at(own, F.col("cell").cast("int")), shard)
    parts = 1 + int(counts.sum()) // (shards * SLOT_ROWS)
    rows = rows.withColumn("shard", shard.cast("int")).drop("cell")
    # the random part is written down, so that a repeated task cannot draw another one
    rows = persist_and_read(rows.withColumn("part", F.floor(F.rand(17) * parts).cast("int")), "shards")
    sums = rows.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy(id_column, "text_crc32"))
    return rows.withColumn("place", place).join(sums, ["shard", "part"]).select(
        id_column, "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("before") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
