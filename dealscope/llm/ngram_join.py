"""Near-duplicate groups of texts: a prefix-tree join of word n-gram sets.

Two texts are linked when the Jaccard similarity of their n-gram sets reaches a
threshold.  The job returns each text's group of linked texts.

1. Every text becomes a set of n-gram hashes.  Hash ranges are dealt to
   buckets, which count each n-gram over all texts and send back those that
   occur more than once.  A block of texts sends each n-gram once, with the
   number of its texts, so a common one weighs no more than others.  An n-gram of one text can be in no intersection, so
   the later steps only carry shared ones.
2. A text with too few shared n-grams has no partner.  The others are ordered
   rarest n-gram first; similar sets must then meet in the first few (their
   prefix), and sets that meet form a block.
3. In a block the sets, in one global order, form a tree of shared prefixes.
   Each set walks that tree, adding up the overlap once for all sets below a
   node, and leaves a subtree when the lengths that remain cannot reach the
   threshold or when all of it is already in the set's own group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.components import connected_components, forest
from dealscope.llm.exchange import BLOCK_ROWS, address, heads_and_parts, packed, unpacked
from dealscope.llm.wordhash import WordHasher, hash_ngrams, release_memory, text_chunks
from dealscope.sources.workspace import persist_and_read

BUCKET_BYTES = 8 << 20  # text whose n-grams one counting bucket receives
BLOCK_GRAMS = 1 << 20  # n-grams gathered before a task sends them to the buckets
HASHED_BYTES = 1 << 18  # text hashed at once: each byte takes some 30 bytes of memory meanwhile
TREE_SETS = 4_096  # sets in one tree; larger blocks are split

_HEADS = [(name, pa.list_(pa.int64())) for name in ("ids", "text_keys", "sizes", "set_keys")] + [("places", pa.binary())]
_HEADS_DDL = "ids array<long>, text_keys array<long>, sizes array<long>, set_keys array<long>, places binary"
_REQUEST = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("first", pa.int64()), ("gram", pa.binary()), ("uses", pa.binary()), *_HEADS])
_REQUEST_DDL = f"bucket long, block long, first long, gram binary, uses binary, {_HEADS_DDL}"
# ``kept`` has a bit for each n-gram that a bucket was sent, the other columns only those that it kept
_SHARED = pa.schema([*_REQUEST, ("kept", pa.binary())])
_SHARED_DDL = f"{_REQUEST_DDL}, kept binary"
_PROFILE = pa.schema(
    [("id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.int64())]
    + [("grams", pa.binary()), ("prefix", pa.int32())]
)
_PROFILE_DDL = "id long, text_key long, n_shingles long, set_key long, grams binary, prefix int"


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in order, the number of each given one among them, and how often each occurs.

    Like ``np.unique``, but with 32-bit numbers: the many values of a block take half the memory.
    """
    order = np.argsort(values).astype(np.uint32)
    values = values[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    places = np.empty(len(values), np.uint32)
    places[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    starts = np.flatnonzero(new)
    return values[starts], places, np.diff(starts, append=len(values)).astype(np.uint32)


def _requests(words: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn texts into n-gram sets and address every n-gram of a block to its counting bucket."""

    def send(block: int, rows: list, grams: list) -> pa.RecordBatch:
        release_memory()
        gram = np.concatenate([np.zeros(0, np.uint64), *grams])
        grams.clear()
        gram, places, uses = _numbered(gram)
        return address(block, buckets, gram, [gram.astype(np.uint32), uses], [*zip(*rows, strict=True)], places, _REQUEST)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, block = WordHasher(), TaskContext.get().partitionId() << 32
        rows, grams, held, waiting = [], [], 0, 0
        for batch in batches:
            ids, keys, texts = batch.columns
            for first, last, data, offsets in text_chunks(texts, HASHED_BYTES):
                for a in range(0, last - first, BLOCK_ROWS):
                    b = min(a + BLOCK_ROWS, last - first)
                    if rows and (held + b - a > BLOCK_ROWS or waiting > BLOCK_GRAMS):
                        yield send(block, rows, grams)
                        rows, grams, held, waiting, block = [], [], 0, 0, block + 1
                    part = data[offsets[a] : offsets[b]]
                    gram, starts = hash_ngrams(*hasher(part, offsets[a : b + 1] - offsets[a]), words)
                    sets = [np.unique(gram[s:e]) for s, e in zip(starts[:-1], starts[1:], strict=True)]
                    sizes = np.fromiter(map(len, sets), np.int64, b - a)
                    # order-free fingerprint of a set: two sums of its hashes and its size
                    key = np.fromiter(
                        (int(s.sum()) ^ int((s * (s | np.uint64(1))).sum()) * 3 + len(s) & (1 << 64) - 1 for s in sets),
                        np.uint64,
                        b - a,
                    )
                    rows.append(
                        (
                            ids.slice(first + a, b - a),
                            keys.slice(first + a, b - a),
                            pa.array(sizes),
                            pa.array(key.view(np.int64)),
                        )
                    )
                    grams += sets
                    held, waiting = held + b - a, waiting + int(sizes.sum())
        if rows:
            yield send(block, rows, grams)

    return run


def _count_bucket(key: tuple, table: pa.Table) -> pa.Table:
    """Keep a bucket's n-grams that occur in two texts or more, with the number of texts."""
    if key[0].as_py() < 0:
        return table.append_column("kept", pa.nulls(len(table), pa.binary())).cast(_SHARED)
    release_memory()
    gram, sizes = unpacked(table, "gram", np.uint32), [len(x) // 4 for x in table.column("gram").to_pylist()]
    kinds, where = np.unique(gram, return_inverse=True)
    uses = np.bincount(where, unpacked(table, "uses", np.uint32), len(kinds)).astype(np.uint32)[where]
    kept, parts = uses > 1, np.cumsum(sizes)[:-1]
    rows = [(packed(g[k]), packed(u[k]), np.packbits(k).tobytes()) for g, u, k in zip(*(np.split(x, parts) for x in (gram, uses, kept)), strict=True)]
    grams, uses, kept = (pa.array(x, pa.binary()) for x in zip(*rows, strict=True))
    none = [pa.nulls(len(table), kind) for _, kind in _HEADS]
    return pa.Table.from_arrays([*(table.column(k) for k in ("bucket", "block", "first")), grams, uses, *none, kept], schema=_SHARED)


def _profiles(least: int, whole: int) -> Callable[[pa.Table], pa.Table]:
    """Put a block's shared n-grams back to its texts; texts that can have a partner keep them."""

    def run(table: pa.Table) -> pa.Table:
        release_memory()
        head, rest = heads_and_parts(table, "ids")
        ids, text_keys, sizes, set_keys = (head.column(k).chunk(0).values for k in ("ids", "text_keys", "sizes", "set_keys"))
        places = unpacked(head, "places", np.uint32)
        grams, counts = np.zeros(int(places.max(initial=0)) + 1, np.uint64), np.zeros(int(places.max(initial=0)) + 1, np.uint32)
        for row in rest.select(["bucket", "first", "gram", "uses", "kept"]).to_batches(max_chunksize=1):
            place = row.column("first")[0].as_py() + np.flatnonzero(np.unpackbits(np.frombuffer(row.column("kept")[0].as_buffer(), np.uint8)))
            grams[place] = unpacked(row, "gram", np.uint32) | np.uint64(row.column("bucket")[0].as_py() << 32)
            counts[place] = unpacked(row, "uses", np.uint32)
        found = counts[places] > 0
        places, owner = places[found], np.repeat(np.arange(len(ids)), sizes.to_numpy())[found]
        gram, uses = grams[places], counts[places]
        order = np.lexsort((gram, uses, owner))
        gram, starts = gram[order], np.searchsorted(owner[order], np.arange(len(ids) + 1))
        n, shared = sizes.to_numpy(), np.diff(starts)
        open_ = (n > 0) & (shared * whole >= n * least)
        # similar sets meet in their first n - ceil(threshold * n) + 1 n-grams; those of one text come first
        prefix = np.minimum(n - -(-n * least // whole) + 1 - (n - shared), shared)
        grams = [gram[a:b].tobytes() if o else None for a, b, o in zip(starts[:-1], starts[1:], open_, strict=True)]
        prefix = pa.array(np.where(open_, prefix, 0).astype(np.int32))
        return pa.Table.from_arrays([ids, text_keys, sizes, set_keys, pa.array(grams, pa.binary()), prefix], schema=_PROFILE)

    return run


def _prefix_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each n-gram in the prefix of a set."""
    for batch in batches:
        keys, grams, prefix = batch.columns
        prefix = prefix.to_numpy()
        parts = [np.frombuffer(g.as_buffer(), np.int64, n) for g, n in zip(grams, prefix, strict=True)]
        gram = np.concatenate([np.zeros(0, np.int64), *parts])
        yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(np.repeat(keys.to_numpy(), prefix))], names=["gram", "set_key"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between sets that follow each other under the same n-gram; the rows come sorted by it."""
    last = None
    for batch in batches:
        gram, key = (c.to_numpy() for c in batch.columns)
        if last is not None:
            gram, key = np.concatenate([last[0], gram]), np.concatenate([last[1], key])
        if len(gram):
            same = gram[1:] == gram[:-1]
            src, dst = forest(key[1:][same], key[:-1][same])
            last = gram[-1:], key[-1:]
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])


class PrefixTree:
    """Sets of ordered items as a tree in which sets with the same beginning share it."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray) -> None:
        """``sets``: ascending item numbers.  ``sizes``: full set sizes, items of no other set included."""
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.order, self.sets, self.sizes = order, [sets[i] for i in order], sizes[order]
        lengths = np.array([len(s) for s in self.sets])
        common = np.zeros(len(order), np.int64)
        for i in range(1, len(order)):
            a, b = self.sets[i - 1], self.sets[i]
            m = min(len(a), len(b))
            differ = np.flatnonzero(a[:m] != b[:m])
            common[i] = differ[0] if len(differ) else m
        #: (first set, end, items, depth after them, longest set, smallest full size, children)
        self.root = self._node(0, len(order), 0, common, lengths)
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            first, end, _, depth = node[:4]
            if end - first > 1:
                cuts = [first, *(first + 1 + np.flatnonzero(common[first + 1 : end] == depth)).tolist(), end]
                node[6] = [self._node(a, b, depth, common, lengths) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                waiting += node[6]

    def _node(self, first: int, end: int, depth: int, common: np.ndarray, lengths: np.ndarray) -> list:
        to = int(common[first + 1 : end].min()) if end - first > 1 else int(lengths[first])
        return [first, end, self.sets[first][depth:to], to, int(lengths[first:end].max()), int(self.sizes[first:end].min()), []]

    def groups(self, least: int, whole: int) -> np.ndarray:
        """For each set the number of a set that stands for its group of linked sets."""
        group = np.arange(len(self.sets))
        present = np.zeros(1 + max((int(s[-1]) for s in self.sets if len(s)), default=0), bool)
        for i, items in enumerate(self.sets):
            present[items] = True
            size = int(self.sizes[i])
            waiting = [(self.root, 0)]
            while waiting:
                node, overlap = waiting.pop()
                first, end, own, depth, longest, smallest, children = node
                if first >= i or (group[first : min(end, i)] == group[i]).all():
                    continue
                left = len(items)
                if len(own):
                    overlap += int(np.count_nonzero(present[own]))
                    left -= int(np.searchsorted(items, own[-1], "right"))
                if (overlap + min(left, longest - depth)) * (least + whole) < least * (size + smallest):
                    continue
                if children:
                    waiting += [(child, overlap) for child in children]
                else:
                    group[group == group[first]] = group[i]
            present[items] = False
        out = np.empty_like(group)
        out[self.order] = np.asarray(self.order)[group]
        return out


def _join_block(least: int, whole: int) -> Callable[[pa.Table], pa.Table]:
    """Link the similar sets of one block through a prefix tree."""

    def run(table: pa.Table) -> pa.Table:
        keys = table.column("set_key").to_numpy()
        grams = [np.frombuffer(g, np.uint64) for g in table.column("grams").to_pylist()]
        items, at, uses = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
        rank = np.empty(len(items), np.uint32)
        rank[np.lexsort((items, -uses))] = np.arange(len(items), dtype=np.uint32)  # common items first: long shared prefixes
        sets = [np.sort(x) for x in np.split(rank[at], np.cumsum([len(g) for g in grams])[:-1])]
        group = PrefixTree(sets, table.column("n_shingles").to_numpy()).groups(least, whole)
        return pa.table({"src": keys, "dst": keys[group]})

    return run


def _similar_sets(sets: DataFrame, least: int, whole: int, tree_sets: int) -> DataFrame:
    """Edges that join all linked sets (``set_key``, ``n_shingles``, ``grams``, ``prefix``)."""
    postings = sets.where("prefix > 0").select("set_key", "grams", "prefix").mapInArrow(_prefix_postings, "gram long, set_key long")
    meetings = postings.repartition("gram").sortWithinPartitions("gram").mapInArrow(_meetings, "src long, dst long")
    blocks = persist_and_read(connected_components(meetings).toDF("set_key", "block"), "ngram-blocks")
    split = blocks.groupBy("block").count().where(F.col("count") > tree_sets)
    split = split.select("block", F.ceil(F.col("count") / tree_sets).cast("int").alias("parts"))
    placed = sets.join(blocks, "set_key").join(split, "block", "left").select("set_key", "n_shingles", "grams", "block", "parts")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("set_key"), F.coalesce("parts", F.lit(1))).cast("int"))
    join = _join_block(least, whole)
    edges = persist_and_read(placed.groupBy("block", "part").applyInArrow(join, "src long, dst long"), "ngram-links")
    if split.isEmpty():
        return edges
    # A block in several trees: sets outside the largest group so far meet the sets of every other tree.
    parts = placed.where("parts is not null")
    groups = connected_components(edges).toDF("set_key", "found")
    parts = parts.join(groups, "set_key", "left").withColumn("found", F.coalesce("found", "set_key"))
    largest = parts.groupBy("block", "found").count().groupBy("block").agg(F.max_by("found", "count").alias("largest"))
    few = parts.join(largest, "block").where("found <> largest").drop("found", "largest")
    columns = ["set_key", "n_shingles", "grams", "block"]
    pairs = few.select(*columns, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"), "part")
    sides = few.select("block", "part").distinct().withColumnRenamed("part", "with")
    others = parts.join(sides, "block").select(*columns, F.col("part").alias("other"), F.col("with").alias("part"))
    meet = pairs.union(others).dropDuplicates(["set_key", "block", "other", "part"])
    return edges.union(meet.groupBy("block", "other", "part").applyInArrow(join, "src long, dst long"))


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    least: int = 75,
    whole: int = 100,
    tree_sets: int = TREE_SETS,
) -> DataFrame:
    """Group the texts whose word n-gram sets have a Jaccard similarity of ``least / whole`` or more.

    Returns one row per input row: the id column, ``n_shingles`` (size of the
    set), ``component_id`` (smallest id of the group that links reach, the
    row's own included), ``text_key`` (hash of the text) and ``group_key`` (number of
    the group, null for an empty set).  Other columns of ``docs`` are not read.

    A text of fewer than ``words`` words has its whole word sequence as its
    only n-gram.  A null, empty or blank text has an empty set and is linked
    with nothing.  A null id stays null and never names a group unless the
    whole group has none.  Repeated rows all return.  An empty table gives an
    empty result.  Comparisons use 64-bit hashes of the n-grams.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    asked = texts.mapInArrow(_requests(words, buckets), _REQUEST_DDL)
    shared = asked.groupBy("bucket").applyInArrow(_count_bucket, _SHARED_DDL)
    profiles = shared.groupBy("block").applyInArrow(_profiles(least, whole), _PROFILE_DDL)
    profiles = persist_and_read(profiles, "ngram-sets")
    sets = profiles.where("grams is not null").dropDuplicates(["set_key"])
    groups = connected_components(_similar_sets(sets, least, whole, tree_sets)).toDF("set_key", "found")
    rows = profiles.select("id", "text_key", "n_shingles", "set_key").join(groups, "set_key", "left")
    rows = rows.withColumn("found", F.coalesce("found", "set_key"))
    named = rows.where("n_shingles > 0").groupBy("found").agg(F.min("id").alias("component"))
    rows = rows.join(named, "found", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    group = F.when(F.col("n_shingles") > 0, F.col("found")).alias("group_key")
    return rows.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), "text_key", group)


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """Keep one row of each near-duplicate group (the smallest id, a null one last), with all its columns.

    Rows with empty texts have no duplicates and all stay.  ``options`` are
    those of :func:`near_duplicate_groups`.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, **options).where("group_key is not null")
    groups = persist_and_read(groups.select(F.col(id_column).alias("_id"), F.col("text_key").alias("_text"), "group_key"), "ngram-groups")
    place = F.struct(F.col("_id").isNull(), "_id", "_text")
    first = groups.groupBy("group_key").agg(F.min(place).alias("first"), F.count("*").alias("rows")).where("rows > 1")
    members = groups.join(first, "group_key").withColumn("stays", place == F.col("first"))
    others = members.where("not stays").select("_id", "_text").distinct()
    rows = docs.withColumn("_key", F.xxhash64(text_column))
    rows = rows.join(others, F.col(id_column).cast("long").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_text")), "left_anti")
    repeated = members.where("stays").groupBy("_id", "_text").count().where("count > 1")
    if not repeated.isEmpty():  # the very same row several times: one of them stays
        full = F.length(F.trim(F.coalesce(F.col(text_column), F.lit("")))) > 0
        rows = rows.where(full).dropDuplicates([id_column, "_key"]).union(rows.where(~full))
    return rows.drop("_key")
