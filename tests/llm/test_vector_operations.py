"""Operations on vectors against brute-force versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealscope.llm.components import connected_components
from dealscope.llm.embedding_neardup import near_duplicate_vectors
from dealscope.llm.topk_search import ImpactIndex, top_k_by_inner_product
from dealscope.llm.whitening import identity_error, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, key string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: groups of close ones, exact copies, and rows that cannot take part."""
    draw = np.random.Generator(np.random.PCG64(2))
    rows = []
    for group in range(12):
        centre = draw.normal(size=16)
        for _ in range(6):
            rows.append((len(rows), (centre + draw.normal(size=16) * 0.13).tolist(), group % 2, "x"))
    rows += [(100, rows[0][1], 0, None), (101, rows[0][1], 1, None), (102, rows[0][1], None, None), (103, None, 0, None)]
    rows += [(104, [0.0] * 16, 0, None), (105, [float("nan")] + [1.0] * 15, 0, None), (106, [None] + [1.0] * 15, 0, None), (107, [], 0, None)]
    return spark.createDataFrame(rows, SCHEMA)


def usable(row):
    return bool(row.embedding) and all(x is not None and np.isfinite(x) for x in row.embedding)


@pytest.mark.parametrize("tile", [4_096, 3])
def test_links_equal_brute_force(vectors, tile):
    rows = vectors.collect()
    group, links = {r.vec_id: r.vec_id for r in rows}, dict.fromkeys((r.vec_id for r in rows), 0)
    for a in rows:
        for b in rows:
            if a.vec_id < b.vec_id and a.label == b.label is not None and usable(a) and usable(b) and any(a.embedding) and any(b.embedding):
                x, y = np.array(a.embedding), np.array(b.embedding)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                    links[a.vec_id] += 1
                    links[b.vec_id] += 1
                    low, high = sorted((group[a.vec_id], group[b.vec_id]))
                    group = {k: low if g == high else g for k, g in group.items()}
    assert sum(links.values()) > 20
    got = near_duplicate_vectors(vectors, tile=tile).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got} == {(k, links[k], group[k], group[k] == k) for k in group}


@pytest.mark.parametrize("block", [8_192, 9])
def test_top_k_equals_brute_force(vectors, block):
    rows = [(r.vec_id, np.floor(np.array(r.embedding, np.float64) * 64).astype(int)) for r in vectors.collect() if usable(r)]
    expected = set()
    for q, x in rows:
        if q % 10 == 0:
            found = sorted((-int(x @ y), v) for v, y in rows if v != q)[:5]
            expected |= {(q, k + 1, v, -s) for k, (s, v) in enumerate(found)}
    got = top_k_by_inner_product(vectors, F.col("vec_id") % 10 == 0, k=5, block=block)
    assert {tuple(r) for r in got.collect()} == expected


def test_searches_of_an_index_are_exact():
    """Few distinct values, ties, zeros, negative and huge components."""
    draw = np.random.Generator(np.random.PCG64(3))
    for high, width in ((3, 5), (40, 64), (1 << 28, 4), (1, 1)):
        block = draw.integers(-high, high, (3_000, width))
        block[::3, 0] = 0
        index = ImpactIndex(block)
        for query in [*draw.integers(-high, high, (6, width)), np.zeros(width, np.int64), block[7]]:
            scores = block @ query
            expected = np.lexsort((np.arange(3_000), -scores))[:20]
            at, found = index.search(query, 20)
            assert at.tolist() == expected.tolist()
            assert found.tolist() == scores[expected].tolist()


def test_a_search_leaves_postings_unread(monkeypatch):
    """Made-up vectors without any structure: the hardest ones to tell apart early."""
    block = np.round(np.random.Generator(np.random.PCG64(4)).normal(size=(6_000, 64)) * 8).astype(np.int64)
    index, count, read = ImpactIndex(block), np.bincount, []
    monkeypatch.setattr(np, "bincount", lambda at, *more: read.append(len(at)) or count(at, *more))
    for query in block[:40]:
        index.search(query, 20)
    assert sum(read) < 0.7 * 40 * block.size


def test_empty_tables(vectors):
    none = vectors.limit(0)
    assert near_duplicate_vectors(none).isEmpty()
    assert top_k_by_inner_product(none, F.lit(True)).isEmpty()


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(300)] + [(500, 501), (7, 7)], "src long, dst long").repartition(5)
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == dict.fromkeys(range(301), 0) | {500: 500, 501: 500}


def test_whitening_equals_numpy(vectors):
    rows = {r.vec_id: r.embedding for r in vectors.collect() if usable(r) and len(r.embedding) == 16}
    x = np.array(list(rows.values()))
    centred = x - x.mean(0)
    variances, axes = (v[..., ::-1] for v in np.linalg.eigh(centred.T @ centred / len(x)))
    expected = np.abs(centred @ axes[:, :5] / np.sqrt(variances[:5]))
    table, found = whiten(vectors, components=5)
    got = {r.vec_id: r.whitened for r in table.collect()}
    assert got.keys() == rows.keys()
    np.testing.assert_allclose(np.abs([got[k] for k in rows]), expected, atol=1e-9)
    np.testing.assert_allclose(found.explained, variances[:5] / variances.sum())
    assert identity_error(table) < 1e-9


def test_whitening_without_variance(spark, vectors):
    same = spark.createDataFrame([(k, [1.0, 2.0], 0, None) for k in range(3)], SCHEMA)
    assert [r.whitened for r in whiten(same)[0].collect()] == [[], [], []]
    line = spark.createDataFrame([(k, [k * 1.0, k * 2.0], 0, None) for k in range(3)], SCHEMA)
    assert {len(r.whitened) for r in whiten(line)[0].collect()} == {1}
    table, found = whiten(vectors.limit(0))
    assert table.count() == found.n == 0
    assert identity_error(table) == 0
