"""Packing of documents into training sequences with related documents side by side.

Documents are dealt to shards.  A shard indexes its documents by their words.
The document that opens a sequence searches the index, and the unused documents
that match it best follow until the sequence is full.  A document cut by the end
of a sequence goes on in the next one and searches for its company there.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dealscope.llm.wordhash import release_memory

WINDOW = 4_096
SHARD_BYTES = 12 << 20
COMMON = 1 / 16  # words in more than this share of a shard's documents are kept as a matrix, not as lists
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # of BM25
NEIGHBOURS = 64  # best matches that are looked at before the index is asked again

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
SYMBOLS = "!-&(-@\\[-`{-~"  # ASCII digits and punctuation but for the apostrophe


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of ranges given by their starts and sizes, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else the next free one from 256."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class TextEncoder:
    """Token ids of many texts at once; every distinct piece of a word is encoded only once.

    For tokenizers that drop white space, ignore case and never join letters
    with digits or punctuation, so that a text's ids are those of its pieces.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.bytes = _byte_letters()

    def _pieces(self, words: pa.Array) -> pa.ListArray:
        """Cut words between letters and other characters where no token can reach across."""
        cut = pc.ascii_lower(words)
        whole = pa.array(np.zeros(len(words), bool))
        for token in self.special:  # these are recognised as they are written
            whole = pc.or_(whole, pc.match_substring(cut, token.lower()))
        cut = pc.replace_substring_regex(cut, f"([{LETTERS}])([{SYMBOLS}'])", "\\1 \\2")
        cut = pc.replace_substring_regex(cut, f"([{SYMBOLS}])([{LETTERS}])", "\\1 \\2")
        return pc.ascii_split_whitespace(pc.if_else(whole, words, cut))

    def _encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces and how many each has."""
        plain = pc.match_substring_regex(pieces, f"^[{LETTERS}]+$").to_pylist()
        texts = pieces.to_pylist()
        others = iter(self.tokenizer.encode_batch([x for x, p in zip(texts, plain, strict=True) if not p], add_special_tokens=False))
        ids, sizes, merge, letters = [], [], self.tokenizer.model.tokenize, self.bytes
        for text, is_plain in zip(texts, plain, strict=True):
            if is_plain:  # nothing to normalise or split: straight to the merges
                if not text.isascii():
                    text = text.lower().encode().decode("latin-1").translate(letters)
                found = [token.id for token in merge(text)]
            else:
                found = next(others).ids
            ids += found
            sizes.append(len(found))
        return np.array(ids, np.uint32), np.array(sizes, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts with the number in each, and a code for each word's first piece with the number of words in each."""
        words = pc.ascii_split_whitespace(texts)
        n_words = np.diff(words.offsets.to_numpy()).astype(np.int64)
        coded = words.flatten().dictionary_encode()
        codes = coded.indices.to_numpy()
        pieces = self._pieces(coded.dictionary)
        parts = pieces.flatten().dictionary_encode()
        part, n_parts = parts.indices.to_numpy(), np.diff(pieces.offsets.to_numpy()).astype(np.int64)
        ids, sizes = self._encode(parts.dictionary)

        # ids of each distinct word, then of each text
        ids = ids[_ranges((np.cumsum(sizes) - sizes)[part], sizes[part])]
        starts = np.concatenate([[0], np.cumsum(sizes[part])])
        ends = np.cumsum(n_parts)
        starts, sizes = starts[ends - n_parts], starts[ends] - starts[ends - n_parts]
        out = [ids[_ranges(starts[some], sizes[some])] for some in (codes[a : a + (1 << 20)] for a in range(0, len(codes), 1 << 20))]
        lengths = np.concatenate([[0], np.cumsum(sizes[codes])])
        bounds = np.concatenate([[0], np.cumsum(n_words)])
        first = np.append(part, 0)[np.minimum(ends - n_parts, len(part))]
        return np.concatenate([ids[:0], *out]), np.diff(lengths[bounds]), first[codes], n_words


class ShardIndex:
    """Index of a shard: for each word the documents that use it, with their BM25 weights.

    Rarer words have lists of documents, common ones a column of a matrix each.
    """

    def __init__(self, terms: np.ndarray, n_terms: np.ndarray) -> None:
        n = len(n_terms)
        width = int(terms.max(initial=0)) + 1
        found, uses = np.unique(np.repeat(np.arange(n), n_terms) * width + terms, return_counts=True)
        doc, term = np.divmod(found, width)
        holders = np.bincount(term, minlength=width)
        rarity = np.log(1 + (n - holders + 0.5) / (holders + 0.5))
        length = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * n_terms / max(1, n_terms.mean()))
        weights = rarity[term] * uses * (SATURATION + 1) / (uses + length[doc])

        common = holders[term] > max(2, n * COMMON)
        kinds, column = np.unique(term[common], return_inverse=True)
        self.common = np.zeros((n, len(kinds)), np.float32)
        self.common[doc[common], column] = weights[common]

        listed = (holders[term] > 1) & ~common
        doc, term, weights = doc[listed], term[listed], weights[listed]
        self.n, self.words, self.doc_starts = n, term, np.searchsorted(doc, np.arange(n + 1))
        order = np.argsort(term, kind="stable")
        self.docs, self.weights = doc[order], weights[order]
        self.sizes = np.bincount(term, minlength=width)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def neighbours(self, doc: int, unused: np.ndarray) -> tuple[list[int], bool]:
        """The unused documents that match best, and whether there are more."""
        words = self.words[self.doc_starts[doc] : self.doc_starts[doc + 1]]
        at = _ranges(self.starts[words], self.sizes[words])
        scores = np.bincount(self.docs[at], self.weights[at], self.n) + self.common @ (self.common[doc] > 0).astype(np.float32)
        scores *= unused
        found = np.flatnonzero(scores)
        more = len(found) > NEIGHBOURS
        if more:
            found = np.sort(found[np.argpartition(-scores[found], NEIGHBOURS)[:NEIGHBOURS]])
        return found[np.argsort(-scores[found], kind="stable")].tolist(), more


def order_by_retrieval(lengths: np.ndarray, index: ShardIndex, window: int) -> list[int]:
    """An order of all documents in which each window of tokens holds the neighbours of the document that opens it."""
    unused, order, filled, next_doc = np.ones(len(lengths), bool), [], 0, 0
    seed, sizes = None, lengths.tolist()
    while len(order) < len(sizes):
        end = (filled // window + 1) * window
        found, more = index.neighbours(seed, unused) if seed is not None else ([], False)
        for doc in found:
            unused[doc] = False
            order.append(doc)
            filled += sizes[doc]
            if filled >= end:
                seed = doc
                break
        else:
            if not more and len(order) < len(sizes):  # nothing else matches: the next document takes over
                while not unused[next_doc]:
                    next_doc += 1
                seed = next_doc
                unused[seed] = False
                order.append(seed)
                filled += sizes[seed]
    return order


def _cuts(total: int, window: int) -> np.ndarray:
    """Ends of sequences: full windows, then powers of two for the rest, which need no padding."""
    ends = list(range(window, total + 1, window))
    rest = total % window
    for power in reversed(range(rest.bit_length())):
        if rest >> power & 1:
            ends.append((ends[-1] if ends else 0) + (1 << power))
    return np.array(ends, np.int64)


def _pack(definition: str, end_id: int, window: int, names: list[str]) -> Callable:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        table = table.sort_by("row").combine_chunks()
        texts = pc.fill_null(table.column("text").combine_chunks(), "")
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
        ids, sizes, terms, n_terms = TextEncoder(definition)(texts)
        order = order_by_retrieval(sizes + 1, ShardIndex(terms, n_terms), window)
        ends, last = np.cumsum(sizes).tolist(), np.array([end_id], np.uint32)
        stream = np.concatenate([part for doc in order for part in (ids[ends[doc] - sizes[doc] : ends[doc]], last)])

        order = np.array(order)
        doc_ends, sequence_ends = np.cumsum(sizes[order] + 1), _cuts(len(stream), window)
        cuts = np.union1d(doc_ends, sequence_ends)
        starts = np.concatenate([[0], cuts[:-1]])
        doc, sequence = np.searchsorted(doc_ends, starts, "right"), np.searchsorted(sequence_ends, starts, "right")
        offsets = np.concatenate([[0], cuts * 4]).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(stream)])
        whole = sizes[order[doc]] + 1
        columns = [
            table.column("id").take(pa.array(order[doc])),
            pa.array(starts - (doc_ends[doc] - whole)),
            pa.array(cuts - starts),
            pa.array(whole),
            pa.array(sequence + (key[0].as_py() << 32)),
            pa.array(starts - np.concatenate([[0], sequence_ends])[sequence]),
            packed,
        ]
        release_memory()
        return pa.Table.from_arrays(columns, names=names)

    return run


def pack_related(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text", shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Place the tokens of all documents in sequences of ``window``, related documents together.

    A document's tokens are those of its text and ``end_id``; a null or empty
    text has only that one.  Returns one row per piece of a document: its id,
    ``start`` and ``length`` within the document's tokens, ``doc_tokens``
    (their number), ``sequence_id``, ``offset`` in it, and ``token_ids`` as
    little-endian unsigned 32-bit numbers.

    Every token lies in exactly one piece.  Sequences are full, except that
    the last tokens of a shard fill sequences whose lengths are powers of two.
    Repeated rows are packed as often as they occur.  Shards hold about
    ``shard_bytes`` of text, dealt by row, so none grows with the table.  See
    ``TextEncoder`` for the tokenizers that this supports.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.monotonically_increasing_id().alias("row"))
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + 16)).first()[0] or 0
    shard = F.pmod(F.xxhash64("row"), F.lit(1 + total // shard_bytes)).alias("shard")
    names = [id_column, "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, " + ", ".join(f"{name} long" for name in names[1:-1]) + ", token_ids binary"
    return rows.select("*", shard).groupBy("shard").applyInArrow(_pack(Path(tokenizer_path).read_text(), end_id, window, names), schema)
