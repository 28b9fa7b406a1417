"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes.  A byte seen
after a context costs its share of that context's counts; an unseen one costs
an escape and is then looked up in the next shorter context.  With frozen
counts the cost depends only on the context and the byte, so the trees are
written out once as a table of code lengths, and a text's length under every
language is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.llm.wordhash import text_chunks

UNDETERMINED = "und"
SAMPLE_ROWS = 3_000  # expected training texts per language, drawn by hash
LEAST_USES = 4  # a three-byte context seen less often is left to its shorter one
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACE = 32


def shifted(symbols: np.ndarray, offsets: np.ndarray, by: int, blank: int) -> np.ndarray:
    """The symbol ``by`` places earlier in the same row, or ``blank`` before its start."""
    out = np.full(len(symbols), blank, symbols.dtype)
    out[by:] = symbols[:-by]
    starts = offsets[:-1]
    for k in range(by):
        at = starts + k
        out[at[at < offsets[1:]]] = blank
    return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Four-byte sequences of each language with their numbers."""
    for batch in batches:
        codes = batch.column(0).to_numpy()
        for first, last, data, offsets in text_chunks(batch.column(1)):
            b = _FOLD[data].astype(np.int64)
            gram = b.copy()
            for by in (1, 2, 3):
                gram |= shifted(b, offsets, by, _SPACE) << (8 * by)
            gram |= np.repeat(codes[first:last].astype(np.int64), np.diff(offsets)) << 32
            gram, uses = np.unique(gram, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(uses)], names=["gram", "uses"])


@dataclass
class ContextTrees:
    """Code lengths in bits, by context, byte and language."""

    languages: list[str]
    symbol: np.ndarray  # number of each byte; bytes never seen in training share number 0
    node: np.ndarray  # row of ``bits`` for each three-symbol context
    bits: np.ndarray  # context x symbol x language

    def lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each row of a chunk takes under each language."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        if not len(data):
            return out
        s = self.symbol[data].astype(np.int32)
        blank, n = int(self.symbol[_SPACE]), self.bits.shape[1]
        context = (shifted(s, offsets, 3, blank) * n + shifted(s, offsets, 2, blank)) * n + shifted(s, offsets, 1, blank)
        costs = self.bits.reshape(-1, len(self.languages))[self.node[context] * n + s]
        full = np.flatnonzero(np.diff(offsets))
        out[full] = np.add.reduceat(costs, offsets[full], axis=0, dtype=np.float64)
        return out


def _trees(languages: list[str], gram: np.ndarray, uses: np.ndarray, least_uses: int) -> ContextTrees:
    """Build the table of code lengths, shortest contexts first."""
    language, parts = gram >> 32, [(gram >> (8 * k)) & 255 for k in range(4)]
    seen = np.unique(np.concatenate([*parts, [_SPACE]]))
    symbol = np.zeros(256, np.uint8 if len(seen) < 256 else np.uint16)
    symbol[seen] = np.arange(1, len(seen) + 1)
    symbol[65:91] = symbol[97:123]
    n, count = len(seen) + 1, len(languages)
    byte, *before = (symbol[p].astype(np.int64) for p in parts)
    chance = np.full((1, n, count), 1 / 256)
    node = np.zeros(1, np.int32)
    for order in range(4):
        context = np.zeros(len(gram), np.int64)
        for k in reversed(range(order)):
            context = context * n + before[k]
        # a longer context starts from the chances of the one without its earliest symbol
        total = np.bincount(context, uses, n**order) if order < 3 else None
        if order == 3:
            known, at = np.unique(context, return_inverse=True)
            total = np.bincount(at, uses)
            known, keep = known[total >= least_uses], (total >= least_uses)[at]
        else:
            known, keep = np.flatnonzero(total), np.ones(len(context), bool)
        where = np.searchsorted(known, context[keep])
        table = np.zeros((len(known), n, count))
        np.add.at(table, (where, byte[keep], language[keep]), uses[keep])
        parent = node[known % max(1, n ** (order - 1))] if order else np.zeros(len(known), np.int32)
        kinds = (table > 0).sum(1, keepdims=True)
        whole = table.sum(1, keepdims=True) + kinds
        lower = chance[parent]
        new = np.where(table > 0, table / np.maximum(whole, 1), np.where(whole > 0, kinds / np.maximum(whole, 1), 1) * lower)
        if order:
            node = np.tile(node, n) if order > 1 else np.zeros(n, np.int32)
        node[known] = len(chance) + np.arange(len(known), dtype=np.int32)
        chance = np.concatenate([chance, new])
    return ContextTrees(languages, symbol, node, -np.log2(chance).astype(np.float32))


def train_language_trees(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    sample_rows: int = SAMPLE_ROWS,
    least_uses: int = LEAST_USES,
) -> ContextTrees:
    """Fit one context tree per language on the labelled rows of ``docs``.

    About ``sample_rows`` texts of each language are used whole, drawn by a
    hash of the text and its place in the table; the sample bounds the size of
    the trees.  Rows with a null language or text teach nothing.
    """
    rows = docs.select(F.col(language_column).alias("name"), F.col(text_column).alias("text")).dropna()
    counts = {r[0]: r[1] for r in rows.groupBy("name").count().collect()}
    names = sorted(counts)
    if not names:
        return ContextTrees([], np.zeros(256, np.uint8), np.zeros(1, np.int32), np.zeros((1, 1, 0), np.float32))
    share = F.create_map(*(F.lit(x) for name in names for x in (name, sample_rows / counts[name])))
    code = F.create_map(*(F.lit(x) for i, name in enumerate(names) for x in (name, i)))
    draw = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw < share[F.col("name")]).select(code[F.col("name")].cast("long").alias("code"), "text")
    grams = sample.mapInArrow(_count_grams, "gram long, uses long").groupBy("gram").agg(F.sum("uses").alias("uses")).toArrow()
    return _trees(names, grams.column("gram").to_numpy(), grams.column("uses").to_numpy(), least_uses)


def language_of(text: Column | str, trees: ContextTrees, docs: DataFrame) -> Column:
    """Struct ``language, score`` of each text.

    The language is the one under which the text takes the fewest bits (the
    first by name among equals); the score is its probability when all
    languages are as likely beforehand.  A null text or one without a letter
    gets ``und`` and 0.  Whole texts count, whatever their length.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vars(trees))  # plain arrays: executors have no copy of this package

    @F.arrow_udf("struct<language: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        trees, best, score = ContextTrees(**shipped.value), [], []
        for _, _, data, offsets in text_chunks(texts):
            bits = trees.lengths(data, offsets)
            best.append(bits.argmin(1))
            score.append(1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1))
        names = pa.array(trees.languages).take(pa.array(np.concatenate([np.zeros(0, np.int64), *best])))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate([np.zeros(0), *score]))], ["language", "score"])

    text = F.col(text) if isinstance(text, str) else text
    none = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    if not trees.languages:
        return none
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), identify(text)).otherwise(none)
