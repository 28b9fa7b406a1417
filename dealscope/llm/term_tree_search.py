"""Ranked lexical search over trees of documents that share frequent terms.

Only terms of the items that search matter, so a document becomes the list of
those that it holds, the most frequent first.  A block of documents sorted by
these lists is a tree: documents with the same first terms share a path.  Each
node keeps the most often that any document below it uses each term, and the
least length factor.  Together they bound the score of everything below.  An
item goes down the most promising paths first and leaves out subtrees whose
bound is below what it has found.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dealscope.llm.wordhash import ALPHANUMERIC_BYTES, WordHasher, text_chunks
from dealscope.sources.workspace import persist_and_read

LEAF = 64  # documents that are scored together
ITEM_BYTES = 4 << 20  # text of the items that one pass over the documents serves
TERMS = 8_192  # distinct terms for which a tree keeps its bounds at once


def _count_terms(terms: np.ndarray) -> Callable:
    """For each text its number of words, and which of ``terms`` (sorted hashes) it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC_BYTES)
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1)):
                words, bounds = hasher(data, offsets)
                at = np.searchsorted(terms, words)
                at[at == len(terms)] = 0
                known = np.flatnonzero(terms[at] == words) if len(terms) else np.zeros(0, int)
                row = np.searchsorted(bounds, known, "right") - 1
                found, uses = np.unique(row * len(terms) + at[known], return_counts=True)
                row, term = np.divmod(found, max(1, len(terms)))
                starts = pa.array(np.searchsorted(row, np.arange(last - first + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(starts, pa.array(values, pa.int32())) for values in (term, uses)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(np.diff(bounds)), *lists], names=["id", "n", "terms", "uses"])

    return run


class DocumentTree:
    """Documents of one block as a tree over their terms.

    ``starts`` bounds each document's postings.  ``terms`` are ranks by
    frequency, ascending within a document, ``uses`` how often it holds them.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, starts: np.ndarray, terms: np.ndarray, uses: np.ndarray) -> None:
        sizes, keys = np.diff(starts), terms.astype(">u4").tobytes()
        paths = [keys[4 * a : 4 * b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
        order = np.array(sorted(range(len(ids)), key=paths.__getitem__), np.int64)
        self.ids, self.m, sizes = ids[order], m[order], sizes[order]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(self.starts[-1]) + np.repeat(starts[:-1][order] - self.starts[:-1], sizes)
        self.terms, self.uses = terms[at], uses[at].astype(np.int64)
        self.gains = 1_000_000_000 * self.uses // (1_000 * self.uses + 8 * np.repeat(self.m, sizes))
        self._grow(sizes)

    def _grow(self, sizes: np.ndarray) -> None:
        """Cut the sorted documents into nodes: ``spans`` of documents, ``parents``, and ``children`` as a range of nodes."""
        self.spans, self.parents, self.children = [(0, len(sizes))], [-1], [None]
        open_nodes = [(0, 0)]
        while open_nodes:
            node, depth = open_nodes.pop()
            first, last = self.spans[node]
            cuts = []
            while not cuts and last - first > LEAF and sizes[last - 1] > depth:  # a path without branches is one node
                here = np.full(last - first, -1, np.int64)
                longer = sizes[first:last] > depth
                here[longer] = self.terms[self.starts[first:last][longer] + depth]
                cuts = (np.flatnonzero(np.diff(here)) + 1 + first).tolist()
                depth += 1
            if not cuts:
                continue
            bounds = [first]
            for a, b in zip(cuts, [*cuts[1:], last], strict=True):
                if b - bounds[-1] > LEAF:  # small neighbours share a leaf
                    bounds.append(a)
            bounds.append(last)
            self.children[node] = (len(self.spans), len(self.spans) + len(bounds) - 1)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                open_nodes.append((len(self.spans), depth))
                self.spans.append((a, b))
                self.parents.append(node)
                self.children.append(None)

    def bounds_for(self, terms: np.ndarray, n_terms: int) -> np.ndarray:
        """For each of ``terms`` (a row) and node, the most that the term can add to a document below the node."""
        place, leaf_of = np.full(n_terms, -1), np.empty(len(self.ids), np.int64)
        place[terms] = np.arange(len(terms))
        for node, (first, last) in enumerate(self.spans):
            if self.children[node] is None:
                leaf_of[first:last] = node
        wanted = place[self.terms] >= 0
        most = np.zeros((len(self.spans), len(terms)), np.int64)
        np.maximum.at(most, (np.repeat(leaf_of, np.diff(self.starts))[wanted], place[self.terms[wanted]]), self.uses[wanted])
        for node in range(len(self.spans) - 1, 0, -1):
            np.maximum(most[self.parents[node]], most[node], out=most[self.parents[node]])
        least = np.array([self.m[first:last].min() for first, last in self.spans])
        return np.ascontiguousarray((1_000_000_000 * most // (1_000 * most + 8 * least[:, None])).T)

    def search(self, bounds: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` documents with a score above 0, ties to the smaller id.

        ``bounds`` has the highest score below each node, ``weights`` the item's weight of every term.
        """
        ids, scores, least, stack = self.ids[:0], self.ids[:0], 1, [0]
        while stack:
            node = stack.pop()
            if bounds[node] < least:
                continue
            if self.children[node] is not None:
                below = np.arange(*self.children[node])
                stack.extend(below[np.argsort(bounds[below], kind="stable")].tolist())
                continue
            first, last = self.spans[node]
            a, b = self.starts[first], self.starts[last]
            total = np.concatenate([[0], np.cumsum(weights[self.terms[a:b]] * self.gains[a:b])])
            found = total[self.starts[first + 1 : last + 1] - a] - total[self.starts[first:last] - a]
            good = found >= least
            ids, scores = np.append(ids, self.ids[first:last][good]), np.append(scores, found[good])
            if len(ids) > k:
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
            if len(ids) == k:
                least = max(1, int(scores.min()))
        return ids, scores


def _search(items: list[tuple[int, np.ndarray, np.ndarray]], rank: np.ndarray, n_docs: int, n_words: int, k: int) -> Callable:
    """Put all items to the tree of each batch of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if items else ():
            ids, n, terms, uses = batch.columns
            starts = terms.offsets.to_numpy().astype(np.int64)
            m = 10 + 90 * n.to_numpy() * n_docs // n_words
            ranks = rank[terms.flatten().to_numpy()]
            order = np.lexsort((ranks, np.repeat(np.arange(len(ids)), np.diff(starts))))
            tree = DocumentTree(ids.to_numpy(), m, starts - starts[0], ranks[order], uses.flatten().to_numpy()[order])
            weights, out, at = np.zeros(len(rank), np.int64), [], 0
            while at < len(items):
                group, held = [], set()
                while at < len(items) and (not group or len(held) < TERMS):
                    group.append(items[at])
                    held.update(items[at][1].tolist())
                    at += 1
                held = np.array(sorted(held), np.int64)
                gains = tree.bounds_for(held, len(rank))
                for number, asked, weight in group:
                    weights[asked] = weight
                    found, scores = tree.search(weight @ gains[np.searchsorted(held, asked)], weights, k)
                    weights[asked] = 0
                    out.append((np.full(len(found), number), found, scores))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["item", "doc_id", "score"])

    return run


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """The ``k`` documents that match each item best, by a lexical score in whole numbers.

    Terms are runs of ASCII letters, digits and all non-ASCII characters; A-Z
    count as a-z.  With N documents that have a term, L terms in them with
    repeats, n of them in one document and df documents that hold a term, the
    term weighs floor(1000 ln((2N + 2) / (2 df + 1))), and a document with
    m = 10 + 90 n N div L that uses it tf times scores that weight times
    1000000000 tf div (1000 tf + 8 m), summed over the item's distinct terms.

    Returns the item's id, ``rank`` (from 1), the document's id and ``score``.
    Equal scores go by ascending id; documents that score 0 are left out, so an
    item may have fewer than ``k`` rows or none.  Items that share an id are
    one item with the terms of all.  Rows without an id are left out, of items
    as of documents.  Repeated documents are each ranked.

    Terms are compared by 64-bit hashes.  Items are served in passes of
    bounded text size, each against all documents.
    """
    spark = docs.sparkSession
    kind = items.schema[item_column].dataType
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    asked = items.select(F.col(item_column).alias("id"), F.col(item_text_column).alias("text")).where("id is not null and text is not null")
    passes = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    found = None
    for part in range(passes):
        wanted = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == part).toArrow()
        hashes = [np.zeros(0, np.uint64)]
        number: dict = {}
        hasher = WordHasher(ALPHANUMERIC_BYTES)
        terms_of: list[list[np.ndarray]] = []
        for first, last, data, offsets in text_chunks(wanted.column("text")):
            words, bounds = hasher(data, offsets)
            hashes.append(words)
            for row in range(first, last):
                key = number.setdefault(wanted.column("id")[row].as_py(), len(number))
                if key == len(terms_of):
                    terms_of.append([])
                terms_of[key].append(words[bounds[row - first] : bounds[row - first + 1]])
        terms = np.unique(np.concatenate(hashes))
        counts = persist_and_read(rows.mapInArrow(_count_terms(terms), "id long, n long, terms array<int>, uses array<int>"), "term-counts")
        n_docs, n_words = counts.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        df = np.zeros(len(terms), np.int64)
        for term, holders in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            df[term] = holders
        rank = np.empty(len(terms), np.int64)
        rank[np.argsort(-df, kind="stable")] = np.arange(len(terms))
        weight = np.array([math.floor(1_000 * math.log((2 * n_docs + 2) / (2 * held + 1))) for held in df.tolist()], np.int64)
        queries = []
        for key, pieces in enumerate(terms_of):
            at = np.searchsorted(terms, np.unique(np.concatenate(pieces)))
            at = at[df[at] > 0]
            queries.append((key, rank[at], weight[at]))
        best = counts.where(F.size("terms") > 0).mapInArrow(_search(queries, rank, n_docs, n_words or 1, k), "item long, doc_id long, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(at, name) for name, at in number.items()], f"item long, name {kind.simpleString()}")
        best = best.join(F.broadcast(names), "item").select(F.col("name").alias(item_column), "rank", F.col("doc_id").alias(id_column), "score")
        found = best if found is None else found.union(best)
    return found
