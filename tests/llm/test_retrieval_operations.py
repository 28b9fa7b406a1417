"""Lexical ranking and packing by retrieval against brute-force versions and the tokenizer library."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from dealscope.llm import term_tree_search
from dealscope.llm.retrieval_packing import ShardIndex, order_by_retrieval, pack_related
from dealscope.llm.term_tree_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, terms string, shard string, id string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: many that share terms, copies, repeated rows, and rows with nulls or no terms."""
    draw = np.random.Generator(np.random.PCG64(5))
    words = [a + b for a in "klmnprst" for b in ("a", "en", "Io", "ué", "7", "ss'", "x-")]
    weights = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(draw.choice(words, int(draw.integers(1, 90)), p=weights / weights.sum())) for _ in range(400)]
    texts += [texts[0]] * 90 + [texts[1].upper(), "", None, " .\n", "ka " * 30_000]
    texts += ["Don't stop... it's 2024!", "<|endoftext|> ok<|startoftext|>", "ΣΑΣ été ﬁn x", "a̸b ≠ c", "İstanbul ½ x²y", "It'S''s 'LLama's re-read"]
    rows = [(k, text, None, None, "x", "y") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "ka len", None, None, None, None)], SCHEMA).repartition(3)


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize(("leaf", "held"), [(64, 8_192), (2, 3)])
def test_ranking_equals_brute_force(spark, docs, monkeypatch, leaf, held):
    monkeypatch.setattr(term_tree_search, "LEAF", leaf)
    monkeypatch.setattr(term_tree_search, "TERMS", held)
    asked = [(1, "ka len unknown"), (2, "MUÉ, sio! sio"), (3, None), (4, ""), (5, "nothing here"), (6, "ka ma len rio tss"), (None, "ka"), (1, "p7")]
    items = spark.createDataFrame(asked, "item_id long, text string")
    counted = [(r.doc_id, Counter(terms(r.text))) for r in docs.collect() if r.doc_id is not None and terms(r.text)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    expected = []
    for item in (1, 2, 6):
        wanted = {t for i, text in asked if i == item for t in terms(text)}
        scores = []
        for doc, uses in counted:
            m = 100 - 90 + 90 * sum(uses.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * uses[t] // (1000 * uses[t] + 8 * m)) for t in wanted if t in uses
            )
            scores += [(-score, doc)] if score > 0 else []
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    got = rank_documents(docs, items)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected


def test_ranking_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "ka")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_packing_places_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_related(docs, path, end_id=2, window=256, shard_bytes=60_000).collect()
    found: dict = {}
    for row in pieces:
        assert len(row.token_ids) == 4 * row.length > 0
        found.setdefault(row.doc_id, []).append((row.start, np.frombuffer(row.token_ids, "<u4").tolist(), row.doc_tokens))
    rows = docs.collect()
    assert sum(row.length for row in pieces) == sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in rows)
    for row in rows:
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        parts = sorted(found[row.doc_id])
        copies = sum(r.doc_id == row.doc_id for r in rows)
        assert {n for *_, n in parts} == {len(ids)}
        for start, part, _ in parts:
            assert part == ids[start : start + len(part)]
        assert sum(len(part) for _, part, _ in parts) == copies * len(ids)
    sequences: dict = {}
    for row in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())


def test_packing_of_an_empty_table(docs):
    assert pack_related(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2).count() == 0


def test_related_documents_share_sequences():
    """Forty topics with words of their own, dealt in turn: a sequence holds few topics, not many."""
    draw = np.random.Generator(np.random.PCG64(6))
    topic = np.arange(800) % 40
    words = np.concatenate([np.where(draw.random(50) < 0.3, draw.integers(50 * t, 50 * t + 50, 50), draw.integers(2_000, 4_000, 50)) for t in topic])
    lengths = np.full(800, 50)
    order = order_by_retrieval(lengths, ShardIndex(words, lengths), 500)
    assert sorted(order) == list(range(800))
    given, packed = (np.mean([len(set(topic[rows[k : k + 10]])) for k in range(0, 800, 10)]) for rows in (np.arange(800), order))
    assert given == 10
    assert packed < given / 2


def test_common_words_also_find_company():
    """Forty documents with a word of their own each; four of them also share one that is too common for a list."""
    shared = [0, 13, 21, 34]
    words = np.concatenate([[k, 40] if k in shared else [k] for k in range(40)])
    lengths = np.array([2 if k in shared else 1 for k in range(40)])
    order = order_by_retrieval(np.full(40, 10), ShardIndex(words, lengths), 400)
    assert sorted(order) == list(range(40))
    assert order[:4] == shared
