"""Log-probabilities of texts under two models learnt from the same corpus.

The base model gives each word its smoothed share of all training words.  The
second model predicts texts bit by bit.  Contexts of one to five bytes each
have the exact numbers of ones and zeros that followed them in the training
texts.  A mixer weighs their logits, with weights chosen by a gate, and is
trained online on every training byte.  What it then says too often or too rarely is
refined: each gate shifts its chances to those seen in training.  Two mixers
with different gates score each text; summed over a text, their shares equal
averaging their probabilities of it.

Texts are stored in blocks.  A block sends each distinct word and byte sequence
once, with its uses in training texts, to the bucket that counts it, and gets
one answer for each, in the order it can restore from its texts.  So a common
word weighs no more than a rare one, and the counts are spread over as many
buckets as the corpus needs.  Each bucket trains mixers of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.llm.exchange import bucket_of, heads_and_parts, packed, unpacked
from dealscope.llm.wordhash import WordHasher, mix, release_memory, text_chunks
from dealscope.sources.workspace import persist_and_read

BUCKET_BYTES = 12 << 20  # text whose words and byte sequences one counting bucket receives
BLOCK_BYTES = 5 << 20  # text gathered before a task sends its words and byte sequences
ORDERS = (1, 2, 3, 4, 5)
_GATES = 256
_STEPS = 24  # of a mixed logit, from -12, that are refined apart
_SLICE = 1 << 17  # byte sequences scored at a time
_U = np.uint64
Tally = tuple[np.ndarray, np.ndarray]


def with_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Append a zero byte to each row as its end."""
    return np.insert(data, offsets[1:], 0), offsets + np.arange(len(offsets))


def byte_grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the five before it in its row, the newest lowest; zeros before a row's start."""
    gram = data.astype(np.uint64)
    out = gram.copy()
    for by in range(1, 6):
        part = np.zeros(len(data), np.uint64)
        part[by:] = gram[:-by]
        for k in range(by):
            at = offsets[:-1] + k
            part[at[at < offsets[1:]]] = 0
        out |= part << _U(8 * by)
    return out


def distinct(keys: np.ndarray) -> np.ndarray:
    """The values of an array in order, each once; the array is sorted in place.

    Sorting is faster here than numpy's own way by hashes.
    """
    keys.sort()
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    return keys[new]


def summed(keys: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sum of their uses, and where each given key is among them."""
    every, at = np.unique(keys, return_inverse=True)
    return every, np.bincount(at, uses, len(every)), at


def merged(rows: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all rows and the sum of their uses.

    Rows are added up in groups no smaller than what was found before them, so
    memory follows the distinct keys, not how many blocks sent them.
    """
    keys, uses, waiting, held = np.zeros(0, np.uint64), np.zeros(0), [], 0
    for number, row in enumerate(rows, 1):
        waiting.append((unpacked(row, "keys", np.uint64), unpacked(row, "uses", np.int32)))
        held += len(waiting[-1][0])
        if held >= max(_SLICE, len(keys)) or number == len(rows):
            keys, uses, _ = summed(*(np.concatenate(x) for x in zip((keys, uses), *waiting, strict=True)))
            waiting, held = [], 0
    return keys, uses


def tally(gram: np.ndarray, uses: np.ndarray, order: int) -> Tally:
    """Sequences of ``order`` bytes and the next one, sorted, and the running sum of their uses."""
    keys, total, _ = summed(gram & _U((1 << 8 * (order + 1)) - 1), uses)
    return keys, np.concatenate([[0.0], np.cumsum(total)])


def bit_counts(gram: np.ndarray, counts: Tally) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit of the last bytes (7 first): its value, and the zeros and ones seen after the bits before it.

    The bytes that share the known bits are neighbours in the tally, so a
    difference of running sums counts them.
    """
    keys, sums = counts
    first = gram & ~_U(255)
    low, high = (sums[np.searchsorted(keys, x)] for x in (first, first + _U(256)))
    for bit in reversed(range(8)):
        middle = sums[np.searchsorted(keys, first + _U(1 << bit))]
        value = ((gram >> _U(bit)) & _U(1)).astype(bool)
        yield value, middle - low, high - middle
        first = first + value * _U(1 << bit)
        low, high = np.where(value, middle, low), np.where(value, high, middle)


def _inputs(gram: np.ndarray, tallies: list[Tally], own: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Logits of the predictors and the level of their experience (0 to 15), by bit (7 first) and order.

    ``own`` is taken out of the counts of each byte itself.
    """
    logit = np.empty((8, len(ORDERS), len(gram)), np.float32)
    level = np.empty(logit.shape, np.uint8)
    for k, order in enumerate(ORDERS):
        part, at = np.unique(gram & _U((1 << 8 * (order + 1)) - 1), return_inverse=True)
        for bit, (value, zeros, ones) in enumerate(bit_counts(part, tallies[k])):
            zeros, ones = np.maximum(zeros - own * ~value, 0), np.maximum(ones - own * value, 0)
            logit[bit, k] = np.log((ones + 0.1) / (zeros + 0.1)).astype(np.float32)[at]
            level[bit, k] = np.minimum(15, np.log2(1 + ones + zeros)).astype(np.uint8)[at]
    return logit, level


def _gates(gram: np.ndarray, bit: int, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight set of each mixer: by the bits known so far, and by the experience of the longest contexts."""
    known = ((_U(256) | (gram & _U(255))) >> _U(bit + 1)).astype(np.int64)
    return known, level[-1].astype(np.int64) * 16 + level[-2]


def _chance(x: np.ndarray) -> np.ndarray:
    return np.clip(1 / (1 + np.exp(-np.clip(x, -30, 30))), 1e-5, 1 - 1e-5)


def _step(x: np.ndarray) -> np.ndarray:
    return np.clip(x + _STEPS / 2, 0, _STEPS - 1).astype(np.int64)


def train_mixers(gram: np.ndarray, tallies: list[Tally], uses: np.ndarray | None = None, rate: float = 0.1, step: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Weights learnt online from byte sequences with their uses, and the refinement of what they give.

    Sequences come in an order without meaning.  Each batch moves a weight by
    its gradient, scaled by all gradients so far, so a sequence counts as often
    as it is used and later batches move the weights less.  A second pass
    compares what the final weights say with what was seen.
    """
    uses = np.ones(len(gram)) if uses is None else uses
    weights, moved = np.full((2, _GATES, len(ORDERS)), 0.4), np.full((2, _GATES, len(ORDERS)), 20.0)
    ones, said, seen = np.zeros((3, 2, _GATES * _STEPS))
    for final in (False, True):
        for begin in range(0, len(gram), _SLICE):
            some, times = gram[begin : begin + _SLICE], uses[begin : begin + _SLICE]
            logit, level = _inputs(some, tallies, own=1)
            size = len(some) if final else step
            for at in range(0, len(some), size):
                part, n = some[at : at + size], times[at : at + size]
                for row, bit in enumerate(reversed(range(8))):
                    value = ((part >> _U(bit)) & _U(1)).astype(np.float64)
                    x = logit[row, :, at : at + size].astype(np.float64)
                    for k, gate in enumerate(_gates(part, bit, level[row, :, at : at + size])):
                        mixed = sum(w.take(gate) * y for w, y in zip(weights[k].T, x, strict=True))
                        chance = _chance(mixed)
                        if final:
                            cell = gate * _STEPS + _step(mixed)
                            for total, of in ((ones, n * value), (said, n * chance), (seen, n)):
                                total[k] += np.bincount(cell, of, _GATES * _STEPS)
                            continue
                        slope = np.stack([np.bincount(gate, n * (value - chance) * y, _GATES) for y in x], 1)
                        moved[k] += slope**2
                        weights[k] += rate * slope / np.sqrt(moved[k])
    usual = np.where(seen > 0, said / np.maximum(seen, 1), 0.5)
    found = (ones + 8 * usual) / (seen + 8)  # few bits hardly move a chance
    return weights, (np.log(found / (1 - found)) - np.log(usual / (1 - usual))).reshape(2, _GATES, _STEPS)


def byte_costs(gram: np.ndarray, tallies: list[Tally], weights: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Bits that the last byte of each sequence takes after the others, under each mixer."""
    total, weights = np.zeros((len(gram), 2), np.float32), np.ascontiguousarray(np.moveaxis(weights, 2, 1), np.float32)
    shifts = shifts.reshape(2, -1).astype(np.float32)
    for begin in range(0, len(gram), _SLICE):
        part = gram[begin : begin + _SLICE]
        logit, level = _inputs(part, tallies)
        for row, bit in enumerate(reversed(range(8))):
            value = ((part >> _U(bit)) & _U(1)).astype(bool)
            for k, gate in enumerate(_gates(part, bit, level[row])):
                x = sum(w.take(gate) * x for w, x in zip(weights[k], logit[row], strict=True))
                one = _chance(x + shifts[k].take(gate * _STEPS + _step(x)))
                total[begin : begin + _SLICE, k] -= np.log2(np.where(value, one, 1 - one))
    return total


_HEADS = [("ids", pa.list_(pa.int64())), ("train", pa.list_(pa.bool_())), ("texts", pa.list_(pa.string()))]
_BLOCK = pa.schema([("block", pa.int64()), *_HEADS])
_BLOCK_DDL = "block long, ids array<long>, train array<boolean>, texts array<string>"
_REQUEST = pa.schema([("words", pa.bool_()), ("bucket", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("uses", pa.binary())])
_REQUEST_DDL = "words boolean, bucket long, block long, keys binary, uses binary"
_ANSWER = pa.schema([("words", pa.bool_()), ("bucket", pa.int64()), ("block", pa.int64()), ("found", pa.binary()), ("kinds", pa.int64())])
_ANSWER_DDL = "words boolean, bucket long, block long, found binary, kinds long"
_SCORED = pa.schema(
    [("id", pa.int64()), ("train", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64())]
    + [("logs", pa.float64()), ("bits", pa.float64()), ("kinds", pa.int64())]
)
_SCORED_DDL = "id long, train boolean, n_tokens long, n_known long, logs double, bits double, kinds long"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put neighbouring texts together in one row of about ``BLOCK_BYTES``."""
    block, rows, held = TaskContext.get().partitionId() << 32, [], 0

    def put() -> pa.RecordBatch:
        heads = [pa.concat_arrays(x) for x in zip(*rows, strict=True)]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in heads]
        return pa.RecordBatch.from_arrays([pa.array([block]), *lists], schema=_BLOCK)

    for batch in batches:
        for first, last, data, _ in text_chunks(batch.column(2)):
            if rows and held + len(data) > BLOCK_BYTES:
                yield put()
                rows, held, block = [], 0, block + 1
            rows.append([x.slice(first, last - first) for x in batch.columns])
            held += len(data)
    if rows:
        yield put()


def _order(keys: np.ndarray, words: bool, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each of a block's sorted keys, and the order in which they are sent."""
    # sequences that share their three latest context bytes are counted together
    to = bucket_of(keys if words else mix(((keys >> _U(8)) & _U(0xFFFFFF)) + _U(1)), buckets)
    return to, np.argsort(to, kind="stable")


def _requests(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Address the distinct words and byte sequences of each block to the buckets that count them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for number in range(len(batch)):
                block, _, train, texts = (column[number] for column in batch.columns)
                learns, found = train.values.to_numpy(zero_copy_only=False), ([], [])
                for first, last, data, offsets in text_chunks(texts.values):
                    word, bounds = hasher(data, offsets)
                    ended, ends = with_ends(data, offsets)
                    for part, keys, at in zip(found, (byte_grams(ended, ends), word), (ends, bounds), strict=True):
                        teaches = np.repeat(learns[first:last], np.diff(at))
                        part.append(np.unique(keys[teaches], return_counts=True))
                        other = distinct(keys[~teaches])
                        part.append((other, np.zeros(len(other), np.int64)))
                for words, parts in zip((False, True), found, strict=True):
                    keys, uses, _ = summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))
                    to, order = _order(keys, words, buckets)
                    to, keys, uses = to[order], keys[order], uses[order].astype(np.int32)
                    cuts = [0, *(np.flatnonzero(np.diff(to)) + 1).tolist(), len(to)] if len(to) else [0]
                    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                        row = [words, int(to[a]), block.as_py(), packed(keys[a:b]), packed(uses[a:b])]
                        yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _REQUEST, strict=True)], schema=_REQUEST)

    return run


def _short_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of three-byte sequences in each block's training texts."""
    for batch in batches:
        for number in range(len(batch)):
            texts, parts = batch.column(1)[number].values.filter(batch.column(0)[number].values), [np.zeros(0, np.uint32)]
            for _, _, data, offsets in text_chunks(texts):
                parts.append((byte_grams(*with_ends(data, offsets)) & _U(0xFFFFFF)).astype(np.uint32))
            gram, uses = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram.astype(np.int32)), pa.array(uses)], names=["gram", "uses"])


def _answers(short) -> Callable[[tuple, pa.Table], pa.Table]:
    """Answer each block with the uses of its words, or with the costs of its byte sequences.

    Tallies of the short orders are those of the whole corpus; of the others a
    bucket has all that its sequences need.  Its mixers learn from all of its
    training bytes.
    """

    def costs(gram: np.ndarray, uses: np.ndarray) -> np.ndarray:
        seen = uses > 0
        tallies = [*short.value, *(tally(gram[seen], uses[seen], order) for order in ORDERS[2:])]
        order = np.argsort(mix(gram[seen] + _U(1)))
        mixers = train_mixers(gram[seen][order], tallies, uses[seen][order])
        return byte_costs(gram, tallies, *mixers).astype(np.float16)

    def run(key: tuple, table: pa.Table) -> pa.Table:
        release_memory()
        words = key[0].as_py()
        rows = table.select(["keys", "uses"]).to_batches(max_chunksize=1)
        keys, uses = merged(rows)
        found = uses if words else costs(keys, uses)
        parts = [packed(found[np.searchsorted(keys, unpacked(row, "keys", np.uint64))]) for row in rows]
        kinds = np.zeros(len(table), np.int64)
        kinds[0] = np.count_nonzero(uses) if words else 0
        return pa.Table.from_arrays([*(table.column(k) for k in ("words", "bucket", "block")), pa.array(parts, pa.binary()), pa.array(kinds)], schema=_ANSWER)

    return run


def places(keys: np.ndarray, asked: np.ndarray, bits: int = 21) -> np.ndarray:
    """Where each asked value is among sorted keys that hold it; most are found by a hash."""
    slot = [((x * _U(0x9E3779B97F4A7C15)) >> _U(64 - bits)).astype(np.int64) for x in (keys, asked)]
    table = np.zeros(1 << bits, np.int64)
    table[slot[0]] = np.arange(len(keys))
    at = table[slot[1]]
    miss = np.flatnonzero(keys[at] != asked) if len(asked) else at
    at[miss] = np.searchsorted(keys, asked[miss])
    return at


def _collect_scores(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """Look the words and bytes of a block's texts up in the buckets' answers and sum them for each text."""

    def run(table: pa.Table) -> pa.Table:
        release_memory()
        head, rest = heads_and_parts(table, "ids")
        ids, train, texts = (head.column(k).chunk(0).flatten() for k, _ in _HEADS)
        hasher, chunks = WordHasher(), []
        for first, last, data, offsets in text_chunks(texts):
            ended, ends = with_ends(data, offsets)
            chunks.append((last - first, *hasher(data, offsets), byte_grams(ended, ends), ends))
        known = []
        for words, column, kind, width in ((False, 3, np.float16, 2), (True, 1, np.float64, 1)):
            keys = distinct(np.concatenate([x[column] for x in chunks]))
            part = rest.filter(pa.compute.equal(rest.column("words"), words)).sort_by("bucket")
            found = unpacked(part, "found", kind, width)
            answers = np.empty_like(found)
            answers[_order(keys, words, buckets)[1]] = found
            known.append((keys, answers))
        (grams, costs), (kinds, uses) = known
        costs, logs, out = costs.astype(np.float32), np.log10(uses + 0.5), []
        for n, word, bounds, gram, ends in chunks:
            owner, at = np.repeat(np.arange(n), np.diff(bounds)), places(kinds, word)
            total = np.add.reduceat(costs[places(grams, gram)], ends[:-1], axis=0, dtype=np.float64)
            low = total.min(1)
            bits = low + 1 - np.log2(np.exp2(low[:, None] - total).sum(1))
            seen = np.bincount(owner, uses[at] > 0, n).astype(np.int64)
            out.append((np.diff(bounds) + 1, seen, np.bincount(owner, logs[at], n), bits))
        size, seen, log, bits = (pa.array(np.concatenate(x)) for x in zip(*out, strict=True))
        new = np.zeros(len(ids), np.int64)
        new[0] = pa.compute.sum(rest.column("kinds")).as_py() or 0
        return pa.Table.from_arrays([ids, train, size, seen, log, bits, pa.array(new)], schema=_SCORED)

    return run


def _short_tallies(blocks: DataFrame) -> Broadcast:
    """Tallies of the two shortest orders: at most 2^24 three-byte sequences, whatever the corpus."""
    short = blocks.select("train", "texts").mapInArrow(_short_grams, "gram int, uses long").groupBy("gram").agg(F.sum("uses").alias("uses")).toArrow()
    gram, uses = short.column("gram").to_numpy().astype(np.uint64), short.column("uses").to_numpy()
    return blocks.sparkSession.sparkContext.broadcast([tally(gram, uses, order) for order in ORDERS[:2]])


def language_model_scores(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text with a word model and a bit-mixing model learnt from the rows where ``learn`` holds.

    Returns per row: the id column, ``n_tokens`` (words plus one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` and
    ``score`` (log10 probability under the word model and the byte model) and
    ``bits_per_byte``'s numerator ``bits``.  Words are runs of bytes other than
    ASCII white space, with A-Z as a-z; the byte model reads texts as they are.

    A null text counts as empty: one end token.  A null id stays null, repeated
    rows all return and all teach, and an empty table gives an empty result.
    Without training rows every token has the same chance.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(learn, F.lit(False)).alias("train"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    blocks = persist_and_read(rows.mapInArrow(_blocks, _BLOCK_DDL), "lm-blocks")
    requests = blocks.mapInArrow(_requests(buckets), _REQUEST_DDL)
    answers = requests.groupBy("words", "bucket").applyInArrow(_answers(_short_tallies(blocks)), _ANSWER_DDL)
    answered = answers.unionByName(blocks, allowMissingColumns=True).groupBy("block")
    scored = persist_and_read(answered.applyInArrow(_collect_scores(buckets), _SCORED_DDL), "lm-scores")
    tokens, texts, kinds = scored.agg(
        F.coalesce(F.sum(F.when(F.col("train"), F.col("n_tokens"))), F.lit(0)), F.count_if("train"), F.coalesce(F.sum("kinds"), F.lit(0))
    ).first()
    whole = np.log10(tokens + 0.5 * (kinds + (texts > 0) + 1))
    end = np.log10(texts + 0.5)
    return scored.select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_known") + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + float(end) - F.col("n_tokens") * float(whole)).alias("base_score"),
        (F.col("bits") * float(-np.log10(2))).alias("score"),
        "bits",
    )
