"""Packed exchange between blocks of rows and buckets of keys.

A task gathers the keys of many rows (a block), sorts them by bucket and sends
one packed row to each bucket.  Row numbers within the block travel along, so a
bucket can answer for each row.  One more packed row carries the columns that
the rows need in the end.  Both sides are ordinary grouped Spark tables.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 60_000  # rows of a block are numbered in 16 bits


def packed(values: np.ndarray) -> bytes:
    """Bytes of an array, all first ones before all second ones: sorted and small numbers compress well this way."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""


def unpacked(table: pa.Table | pa.RecordBatch, name: str, kind: type, width: int = 1) -> np.ndarray:
    """All packed values of a column as one array, of ``width`` columns if there are several."""
    size = np.dtype(kind).itemsize * width
    parts = [np.frombuffer(x, np.uint8).reshape(size, -1).T for x in table.column(name).to_pylist()]
    out = np.ascontiguousarray(np.concatenate([np.zeros((0, size), np.uint8), *parts])).view(kind)
    return out if width > 1 else out[:, 0]


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each 64-bit hash: ranges of its upper half."""
    to = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return to.astype(np.uint16) if buckets < 1 << 16 else to


def address(
    block: int, buckets: int, keys: np.ndarray, values: Sequence[np.ndarray], heads: Sequence[Sequence[pa.Array]], blob: np.ndarray, schema: pa.Schema
) -> pa.RecordBatch:
    """Rows ``bucket, block, first, values..., heads..., blob`` for the sorted keys of one block.

    ``values`` run parallel to ``keys``; each becomes a packed column, and
    ``first`` is the position of a row's first key.  ``heads`` hold pieces of
    the columns with one entry per row of the block; they become lists in one
    row of their own, which also carries ``blob``.  Its bucket is negative and no
    other block's, so that these large rows never meet in one group.
    """
    to = bucket_of(keys, buckets)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(to)) + 1, [len(to)]]) if len(to) else np.zeros(1, int)
    parts = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
    n = len(parts)
    columns = [pa.array([*(int(to[a]) for a, _ in parts), -1 - block], pa.int64()), pa.array([block] * (n + 1), pa.int64())]
    columns += [pa.array([*(a for a, _ in parts), None], pa.int64())]
    columns += [pa.array([*(packed(v[a:b]) for a, b in parts), None], pa.binary()) for v in values]
    for pieces in heads:
        column = pa.concat_arrays(pieces)
        offsets = pa.array([None] * n + [0, len(column)], pa.int32())
        columns.append(pa.ListArray.from_arrays(offsets, column))
    columns.append(pa.array([None] * n + [packed(blob)], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def heads_and_parts(table: pa.Table, head: str) -> tuple[pa.Table, pa.Table]:
    """Split a block's rows into the one that carries its columns and the buckets' answers."""
    is_head = pa.compute.is_valid(table.column(head))
    return table.filter(is_head), table.filter(pa.compute.invert(is_head))
