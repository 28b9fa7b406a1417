"""Best-fit packing of texts into training sequences of several permitted lengths."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (2_048, 4_096, 8_192, 16_384)
WINDOW = 20_000  # pieces that are packed together


def sequence_cost(capacity: int) -> float:
    """Work of training on one sequence, padding included: a part per token and a part per pair of tokens."""
    return 64 + capacity * (1 + capacity / 32_768)


def _best_fit(lengths: Sequence[int], capacities: Sequence[int], costs: Sequence[float]) -> tuple[list[int], list[int], list[int]]:
    """Pack lengths, longest first, each into the open bin it fills best.

    Without such a bin it opens the permitted size that costs least for each
    token it can hold of what is left.  Returns bins, offsets and the bins' fill.
    """
    bins, offsets, sizes, fill = [], [], [], []
    by_room: dict[int, list[int]] = {}
    open_rooms, rest = 0, sum(lengths)
    for length in lengths:
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room = min((cost / min(size, rest), size) for size, cost in zip(capacities, costs, strict=True) if size >= length)[1]
            chosen = len(sizes)
            sizes.append(room)
            fill.append(0)
        bins.append(chosen)
        offsets.append(fill[chosen])
        fill[chosen] += length
        rest -= length
        if room > length:
            by_room.setdefault(room - length, []).append(chosen)
            open_rooms |= 1 << (room - length)
    return bins, offsets, fill


def pack_lengths(lengths: np.ndarray, capacities: Sequence[int], cost: Callable[[int], float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin, offset and bin capacity of each length, at the least total cost found.

    The permitted sizes compete jointly: each prefix of them is tried as the
    set that may be opened (if it holds the longest piece), every bin is then
    cut down to the smallest permitted size that holds its contents, and the
    cheapest outcome is kept.
    """
    capacities = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    ordered, permitted, best = lengths[order].tolist(), np.array(capacities), None
    for n in range(1, len(capacities) + 1):
        if capacities[n - 1] < ordered[0]:
            continue
        bins, offsets, fill = _best_fit(ordered, capacities[:n], [cost(c) for c in capacities[:n]])
        final = permitted[np.searchsorted(permitted, fill)]
        total = sum(cost(int(c)) * int(k) for c, k in zip(*np.unique(final, return_counts=True), strict=True))
        if best is None or total < best[0]:
            best = total, np.array(bins), np.array(offsets), final
    _, bins, offsets, final = best
    out = np.empty((3, len(lengths)), np.int64)
    out[:, order] = bins, offsets, final[bins]
    return tuple(out)


def pack_sequences(
    docs: DataFrame, length: Column | None = None, id_column: str = "doc_id", text_column: str = "text", capacities: Sequence[int] = CAPACITIES, window: int = WINDOW
) -> DataFrame:
    """Place every text in a training sequence without cutting texts that fit one.

    Returns one row per piece: the id column, ``piece`` (from 0), ``start`` and
    ``length`` in the text, ``sequence`` (its number), ``offset`` in it and
    ``capacity`` (its permitted length).  A text longer than the largest
    capacity is cut into pieces of that size and a rest; nothing is dropped.

    ``length`` counts a text's tokens; by default its UTF-8 bytes and an end
    mark, as byte-level models read it.  A null or empty text still has its end
    mark.  Repeated rows are packed as often as they occur.  Pieces are packed
    in windows of about ``window``, dealt at random, so no task grows with the table.
    """
    if length is None:
        length = F.coalesce(F.octet_length(text_column), F.lit(0)) + 1
    largest = max(capacities)
    rows = docs.select(F.col(id_column).alias("id"), length.cast("long").alias("whole"))
    pieces = rows.select("id", "whole", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("whole") - 1) / largest).cast("long"))).alias("piece"))
    pieces = pieces.select("id", "piece", (F.col("piece") * largest).alias("start"), F.least(F.lit(largest), F.col("whole") - F.col("piece") * largest).alias("length"))
    total = rows.agg(F.sum(F.ceil(F.col("whole") / largest))).first()[0] or 0
    windows = 1 + int(total) // window
    place = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(windows)).alias("window")

    def run(key: tuple, table: pa.Table) -> pa.Table:
        bins, offsets, sizes = pack_lengths(table.column("length").to_numpy(), capacities, sequence_cost)
        number = bins + (key[0].as_py() << 32)
        columns = [*table.drop_columns("window").columns, pa.array(number), pa.array(offsets), pa.array(sizes)]
        return pa.Table.from_arrays(columns, names=names)

    names = [id_column, "piece", "start", "length", "sequence", "offset", "capacity"]
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, " + ", ".join(f"{name} long" for name in names[1:])
    return pieces.select("*", place).groupBy("window").applyInArrow(run, schema)
