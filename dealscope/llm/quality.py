"""Text quality from trusted positives and unlabelled text (positive-unlabelled learning).

Only good texts are trusted as labels.  Everything else is unlabelled: a mix of
good and bad texts with a known share of good ones (the class prior).  The
classifier minimises the non-negative unbiased risk: the loss of the positives
counts with the prior, and the loss of taking texts as bad is measured on the
unlabelled ones less the share that the positives explain.  That difference
cannot be negative in truth, so a step that drives it below zero is reversed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.llm.wordhash import WordHasher, text_chunks

SAMPLE_ROWS = 12_000  # expected positives, and as many unlabelled texts, that the fit sees
# Kinds of bytes: other, lower case, upper case, digit, part of a non-ASCII letter, space, line break,
# sentence end, comma or semicolon, exclamation or question mark, bar, bracket or quote, symbol.
_KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate(
    (range(97, 123), range(65, 91), range(48, 58), range(128, 256), b" \t", b"\r\n", b".:", b",;", b"!?", b"|", b"()[]{}<>\"'-", b"#$%&*+/=@\\^_`~"), 1
):
    _KINDS[list(_bytes)] = _kind
_N = int(_KINDS.max()) + 1


def text_features(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> np.ndarray:
    """One row of numbers per text: shares of neighbouring byte kinds, and how much its words repeat."""
    rows, size = len(offsets) - 1, np.diff(offsets)
    kind = _KINDS[data]
    at = np.repeat(np.arange(rows) * _N * _N, size)
    inside = at[1:] == at[:-1]  # a text's last byte and the next text's first are no neighbours
    pairs = np.bincount((at[1:] + kind[:-1] * _N + kind[1:])[inside], minlength=rows * _N * _N)
    word, bounds = hasher(data, offsets)
    words = np.diff(bounds)
    again = []
    for by in (1, 2):
        same = np.zeros(len(word), bool)
        same[by:] = word[by:] == word[:-by]
        for k in range(by):  # words that start a text repeat nothing
            first = bounds[:-1] + k
            same[first[first < len(word)]] = False
        total = np.concatenate([[0], np.cumsum(same)])
        again.append((total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(words, 1))
    kinds = np.fromiter((len(np.unique(word[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)), np.int64, rows)
    more = [*again, kinds / np.maximum(words, 1), np.log1p(words) / 10, size / np.maximum(words, 1) / 20, size == 0]
    return np.column_stack([np.sqrt(pairs.reshape(rows, -1) / np.maximum(size, 1)[:, None]), *more]).astype(np.float32)


def _sampled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for first, last, data, offsets in text_chunks(batch.column(1)):
            rows = [x.tobytes() for x in text_features(data, offsets, hasher)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(rows, pa.binary())], names=["positive", "features"])


def non_negative_risk_fit(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3_000, rate: float = 0.02, batch: int = 1_024, decay: float = 1e-5
) -> np.ndarray:
    """Weights (bias last) of a logistic model that minimise the non-negative risk.

    Logistic losses make the output an estimate of the chance that a text is good.
    """
    draw = np.random.Generator(np.random.PCG64(11))
    w, mean, square = np.zeros(positive.shape[1] + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        p, u = (np.column_stack([x[draw.integers(0, len(x), batch)], np.ones(batch)]) for x in (positive, unlabelled))
        at_p, at_u = (np.clip(x @ w, -30, 30) for x in (p, u))
        good_p, good_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        bad_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        slope_bad = (good_u @ u - prior * (good_p @ p)) / batch
        slope = -slope_bad if bad_risk < 0 else prior * ((good_p - 1) @ p) / batch + slope_bad
        slope = slope + decay * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        size = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        w = w - size * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    quality_column: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> np.ndarray:
    """Fit on the rows of ``docs``: those labelled 1 are positives, and all rows serve as unlabelled text.

    The prior is estimated as the share of 1 among the labels.  About
    ``sample_rows`` positives and as many unlabelled texts take part, drawn by
    a hash of the id and used whole.  Of repeated ids one row takes part, and
    the lowest of their labels counts; a null id teaches nothing.  Without
    positives the model scores every text 0.5.
    """
    marks = labels.groupBy(id_column).agg(F.min(quality_column).alias("quality"))
    ids = docs.select(id_column).dropna().distinct().join(marks, id_column, "left").select(id_column, (F.col("quality") == 1).alias("good"))
    good, labelled, total = ids.agg(F.count_if("good"), F.count("good"), F.count("*")).first()
    none = np.zeros(_N * _N + 7)
    if not good:
        return none
    draw = F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) / float(1 << 30)
    as_good = F.when(F.col("good") & (draw < sample_rows / good), F.lit(True))
    as_any = F.when(1 - draw < sample_rows / total, F.lit(False))
    sample = ids.select(id_column, F.explode(F.array_compact(F.array(as_good, as_any))).alias("positive"))
    # the sample is bounded by sample_rows, whatever the size of the table
    texts = docs.select(id_column, F.coalesce(F.col(text_column), F.lit("")).alias("text")).join(F.broadcast(sample), id_column)
    texts = texts.dropDuplicates([id_column, "positive"]).select("positive", "text")
    found = texts.mapInArrow(_sampled_features, "positive boolean, features binary").toArrow()
    features = np.frombuffer(b"".join(found.column("features").to_pylist()), np.float32).reshape(len(found), -1)
    positive = found.column("positive").to_numpy()
    if positive.all() or not positive.any():
        return none
    return non_negative_risk_fit(features[positive], features[~positive], min(good / labelled, 0.99))


def quality_of(text: Column | str, weights: np.ndarray) -> Column:
    """Score from 0 to 1 of each text, higher for texts that look like the trusted ones.

    Whole texts count.  A null text is scored as an empty one.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        hasher, out = WordHasher(), [np.zeros(0)]
        for _, _, data, offsets in text_chunks(texts):
            x = text_features(data, offsets, hasher) @ weights[:-1] + weights[-1]
            out.append(1 / (1 + np.exp(-np.clip(x, -30, 30))))
        return pa.array(np.concatenate(out))

    return score(text)
