"""SentencePiece encoding and decoding of text columns with a given model file.

Texts are cut into marked words: a word with the marks that stand for the
spaces before it.  The distinct words of a batch are sorted, which lines them
up as a depth-first walk through their prefix tree.  For every prefix the walk
knows the last piece of its best segmentation, and words that begin alike reuse
it.  In a model of merges (BPE) the best segmentation of a prefix extends that
of a shorter one by a piece exactly if the two pieces stay apart when merged on
their own, so a forward step needs only its predecessor.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.llm.wordhash import release_memory

MARK = "▁"
KNOWN_WORDS = 400_000  # words whose pieces a task remembers
CHUNK_CHARS = 4 << 20  # text whose words are sorted together; more text shares more prefixes


def load_pieces(path: str) -> dict[str, list]:
    """Pieces, scores and types of a SentencePiece model file of the BPE type."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    normal = model.normalizer_spec
    if model.trainer_spec.model_type != 2 or normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix:
        raise ValueError("expected a BPE model that keeps texts as they are and marks their start")
    return {"pieces": [p.piece for p in model.pieces], "scores": [p.score for p in model.pieces], "types": [p.type for p in model.pieces]}


def _marked_words(text: str) -> list[str]:
    """Words of a text, each without the first of the marks before it."""
    if not text:
        return []
    words = text.replace(MARK, " ").split(" ")
    if "" not in words:
        return words
    return [w[1:] for w in re.findall(f"{MARK}+[^{MARK}]*", MARK + text.replace(" ", MARK))]


class PieceCodec:
    """Encoder and decoder for one model."""

    NORMAL, UNKNOWN, BYTE = 1, 2, 6

    def __init__(self, pieces: list[str], scores: list[float], types: list[int]) -> None:
        self.pieces, self.types = pieces, types
        self.ids = {p: i for i, (p, t) in enumerate(zip(pieces, types, strict=True)) if t == self.NORMAL}
        self.scores = scores
        self.unknown = types.index(self.UNKNOWN)
        self.bytes = {int(p[3:5], 16): i for i, (p, t) in enumerate(zip(pieces, types, strict=True)) if t == self.BYTE}
        self.begins = {piece[:n] for piece in self.ids for n in range(1, len(piece) + 1)}
        self.steps: dict[str, tuple[str, list]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> list[str]:
        """Segment a word by joining the best-scored neighbours first, the leftmost among equals."""
        parts, after = list(word), list(range(1, len(word) + 1))
        before = list(range(-1, len(word) - 1))
        waiting = []

        def offer(a: int) -> None:
            b = after[a]
            if b < len(word) and (piece := self.ids.get(parts[a] + parts[b])) is not None:
                heapq.heappush(waiting, (-self.scores[piece], a, parts[a] + parts[b]))

        for a in range(len(word) - 1):
            offer(a)
        while waiting:
            _, a, joined = heapq.heappop(waiting)
            b = after[a]
            if not parts[a] or b >= len(word) or parts[a] + parts[b] != joined:
                continue
            parts[a], parts[b], after[a] = joined, "", after[b]
            if after[a] < len(word):
                before[after[a]] = a
            offer(a)
            if before[a] >= 0:
                offer(before[a])
        return [p for p in parts if p]

    def _may_follow(self, last: str, piece: str) -> bool:
        """Whether two pieces (or one, after nothing) stay as they are when their text is merged."""
        if len(self.apart) > 300_000:
            self.apart.clear()
        found = self.apart[last, piece] = self.merge(last + piece) == ([last, piece] if last else [piece])
        return found

    def _codes(self, parts: list[str]) -> bytes:
        """Numbers of some pieces, four bytes each; a character without a piece becomes its bytes."""
        out = []
        for part in parts:
            if (piece := self.ids.get(part)) is not None:
                out.append(piece)
            elif self.bytes:
                out += [self.bytes[b] for b in part.encode("utf-8", "surrogatepass")]
            else:
                out.append(self.unknown)
        return np.array(out, np.int32).tobytes()

    def _step(self, text: str) -> tuple[str, list]:
        """The longest end of ``text`` that some piece begins with, and the pieces of several characters that end there."""
        if len(self.steps) > 300_000:
            self.steps.clear()
        open_end = next((text[k:] for k in range(len(text)) if text[k:] in self.begins), "")
        endings = [open_end[k:] for k in range(len(open_end) - 1) if open_end[k:] in self.ids]
        found = self.steps[text] = (open_end, [(len(piece), piece, self._codes([piece])) for piece in endings])
        return found

    def learn(self, words: list[str]) -> None:
        """Segment sorted distinct words, given without their first mark.

        The lists hold the forward state of each prefix of the current word:
        the end that may grow into a piece, the last piece of the best
        segmentation, and that piece's number.  The next word keeps the states
        of the prefix that both share.
        """
        opened, last, codes = ["", self._step(MARK)[0]], ["", MARK], [b"", self._codes([MARK])]
        previous, steps, apart, single = "", self.steps, self.apart, {}
        for word in words:
            if word.startswith(MARK):  # pieces of several marks have equal scores, which only whole words settle
                self.known[word] = self._codes(self.merge(MARK + word))
                continue
            shared = 0
            for a, b in zip(previous, word, strict=False):
                if a != b:
                    break
                shared += 1
            del opened[shared + 2 :], last[shared + 2 :], codes[shared + 2 :]
            state = opened[-1]
            for char in word[shared:]:
                state, endings = steps.get(state + char) or self._step(state + char)
                for size, piece, code in endings:
                    before = last[-size]
                    if (fits := apart.get((before, piece))) is None:
                        fits = self._may_follow(before, piece)
                    if fits:
                        codes.append(code)
                        last.append(piece)
                        break
                else:
                    if (code := single.get(char)) is None:
                        code = single[char] = self._codes([char])
                    codes.append(code)
                    last.append(char)
                opened.append(state)
            parts, end = [], len(word) + 1
            while end:
                parts.append(codes[end])
                end -= len(last[end])
            self.known[word] = b"".join(parts[::-1])
            previous = word

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the number of each text."""
        words = [_marked_words(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.learn(sorted(set(chain.from_iterable(words)) - self.known.keys()))
        found = [b"".join(map(self.known.__getitem__, w)) for w in words]
        return np.frombuffer(b"".join(found), np.int32), np.fromiter(map(len, found), np.int64, len(found)) // 4

    def decode(self, ids: list[int]) -> str:
        """Text of a list of piece ids."""
        out = b"".join(map(self._raw().__getitem__, ids)).decode("utf-8", "replace")
        out = out.replace(MARK, " ")
        return out[1:] if out.startswith(" ") else out

    def _raw(self) -> list[bytes]:
        if not hasattr(self, "raw"):
            special = {self.NORMAL: lambda p: p.encode(), self.BYTE: lambda p: bytes([int(p[3:5], 16)]), self.UNKNOWN: lambda _: " ⁇ ".encode()}
            self.raw = [special.get(t, lambda _: b"")(p) for p, t in zip(self.pieces, self.types, strict=True)]
        return self.raw


@lru_cache(maxsize=1)
def _shipped(context: SparkContext, path: str, changed: int) -> Broadcast:
    """A model file as it was when ``changed``, sent once for all columns that use it.

    Workers then keep one codec with its known words, not one for each column.
    """
    return context.broadcast(load_pieces(path))


def _model(path: str, docs: DataFrame) -> Broadcast:
    return _shipped(docs.sparkSession.sparkContext, path, os.stat(path).st_mtime_ns)


def _codec(model: dict) -> PieceCodec:
    """The codec kept with the broadcast model, so that the tasks of a worker share the words they have met."""
    if "codec" not in model:
        model["codec"] = PieceCodec(**model)
    return model["codec"]


def _parts(texts: pa.Array) -> Iterator[list[str]]:
    """Runs of texts of about ``CHUNK_CHARS`` characters; nulls as empty texts."""
    part, held = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        held += len(part[-1])
        if held > CHUNK_CHARS:
            yield part
            part, held = [], 0
    if part:
        yield part


def encode_pieces(text: Column | str, model_path: str, docs: DataFrame) -> Column:
    """Piece ids of each text, equal to those of the SentencePiece library.

    Whole texts are encoded.  A null text gives null and an empty one an empty
    list.  A character outside the vocabulary becomes its bytes.
    """
    shipped = _model(model_path, docs)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(shipped.value)
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for part in _parts(texts):
            new = codec.encode(part)
            ids.append(new[0])
            sizes.append(new[1])
        release_memory()
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(ids)))

    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.isNotNull(), encode(text))


def decode_pieces(ids: Column | str, model_path: str, docs: DataFrame) -> Column:
    """Texts of lists of piece ids; null for a null list."""
    shipped = _model(model_path, docs)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(shipped.value)
        return pa.array([None if x.as_py() is None else codec.decode(x.values.to_numpy().tolist()) for x in lists], pa.string())

    return decode(ids)
