"""Operations on texts against brute-force versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import math
import os
import re
import tracemalloc
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from dealscope.llm import lm_scoring, ngram_join, queries, sentencepieces
from dealscope.llm.exchange import address, packed
from dealscope.llm.language_id import language_of, train_language_trees
from dealscope.llm.license_scan import LicenseRules, licenses_of
from dealscope.llm.lm_scoring import ORDERS, bit_counts, language_model_scores, tally
from dealscope.llm.ngram_join import near_duplicate_groups, one_of_each_group
from dealscope.llm.packing import CAPACITIES, pack_sequences
from dealscope.llm.quality import quality_of, train_quality_model
from dealscope.llm.sentencepieces import decode_pieces, encode_pieces
from dealscope.llm.sharding import assign_shards, minimax_cuts

SCHEMA = "doc_id long, text string, lang string, score string"  # ``score`` clashes with names the operations use


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: near copies, exact copies, repeated rows, and rows with nulls or no words."""
    draw = np.random.Generator(np.random.PCG64(3))
    base = [" ".join(draw.choice(["sun", "rain", "wind", "Snow", "hail", "fog"], 60)) for _ in range(6)]
    rows = [(i, t, "en", "x") for i, t in enumerate(base)]
    for k, text in enumerate(base):
        w = text.split()
        rows.append((20 + k, " ".join(w[:57] + ["new"] * 2), "en", None))  # above the threshold
        rows.append((40 + k, " ".join(w[:30] + ["other"] + w[31:50]), "en", None))  # below it
    rows += [(60, base[0], "en", None), (61, base[0].upper(), None, None), (61, base[0].upper(), None, None)]
    rows += [(70, None, None, None), (71, "", "en", None), (72, " \n\t", "en", None), (73, "two words", "en", None)]
    rows += [(74, "Two  WORDS", "en", None), (None, "two words", None, None), (75, "word " * 9000, "en", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def expected_groups(rows):
    sets = []
    for row in rows:
        w = words(row.text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    out = []
    for i, row in enumerate(rows):
        ids = [r.doc_id for r, g in zip(rows, group, strict=True) if g == group[i] and r.doc_id is not None]
        out.append((row.doc_id, len(sets[i]), min(ids, default=None) if sets[i] else row.doc_id))
    return sorted(out, key=repr)


@pytest.mark.parametrize("tree_sets", [4_096, 2])
def test_near_duplicates_equal_brute_force(docs, tree_sets):
    got = near_duplicate_groups(docs, tree_sets=tree_sets).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=repr) == expected_groups(docs.collect())


def test_buckets_of_n_grams_may_share_none(docs, monkeypatch):
    monkeypatch.setattr(ngram_join, "BUCKET_BYTES", 500)
    got = near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=repr) == expected_groups(docs.collect())


def test_one_document_of_each_group_stays(docs):
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    groups = {g for _, n, g in expected_groups(docs.collect()) if n}
    rows = kept.collect()
    assert sorted(r.doc_id for r in rows if words(r.text)) == sorted(groups)
    assert {r.doc_id for r in rows if not words(r.text)} == {70, 71, 72}


def test_copies_send_their_words_once(spark):
    text = "one two three four five six seven"
    rows = spark.range(400).coalesce(1).select("id", F.lit(7).cast("long").alias("key"), F.lit(text).alias("text"))
    sent = rows.mapInArrow(ngram_join._requests(5, 1), ngram_join._REQUEST_DDL).where("bucket >= 0")
    assert [len(r.gram) // 4 for r in sent.collect()] == [3]
    rows = rows.select("id", F.lit(True).alias("train"), "text")
    blocks = rows.mapInArrow(lm_scoring._blocks, lm_scoring._BLOCK_DDL)
    sent = blocks.mapInArrow(lm_scoring._requests(1), lm_scoring._REQUEST_DDL).where("words")
    assert [len(r["keys"]) // 8 for r in sent.collect()] == [7]


def test_a_bucket_needs_memory_for_distinct_keys_only():
    """Many blocks send the same keys: adding them up takes a small part of the memory of all that was sent."""
    keys = np.arange(50_000, dtype=np.uint64)
    row = pa.RecordBatch.from_pydict({"keys": [packed(keys)], "uses": [packed(np.ones(len(keys), np.int32))]})
    tracemalloc.start()
    found, uses = lm_scoring.merged([row] * 200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(found, keys)
    assert set(uses) == {200}
    assert peak < 200 * keys.nbytes / 4


def test_word_scores_equal_their_formula(docs):
    got = language_model_scores(docs, F.col("doc_id") % 2 == 0).collect()
    rows = docs.collect()
    counts = Counter(w for r in rows if r.doc_id is not None and r.doc_id % 2 == 0 for w in [*words(r.text), None])
    total, kinds = sum(counts.values()), len(counts)
    expected = []
    for r in rows:
        tokens = [*words(r.text), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens)
        expected.append((r.doc_id, len(tokens), sum(counts[w] > 0 for w in tokens), round(base, 5)))
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in got), key=repr) == sorted(expected, key=repr)
    assert all(r.train_tokens == total and r.score < 0 for r in got)


def test_every_byte_sequence_counts_for_every_order():
    draw = np.random.Generator(np.random.PCG64(5))
    gram = np.unique(sum(draw.integers(97, 101, 3000).astype(np.uint64) << np.uint64(8 * k) for k in range(6)))
    uses = draw.integers(1, 3, len(gram))
    for order in ORDERS:
        seen = Counter()
        for g, n in zip(gram.tolist(), uses.tolist(), strict=True):
            for bit in range(8):
                seen[(g & ((1 << 8 * (order + 1)) - 1)) >> bit, bit] += n
        for bit, (_, zeros, ones) in zip(reversed(range(8)), bit_counts(gram & np.uint64((1 << 8 * (order + 1)) - 1), tally(gram, uses, order)), strict=True):
            prefix = [((g & ((1 << 8 * (order + 1)) - 1)) >> bit) & ~1 for g in gram.tolist()]
            assert zeros.tolist() == [seen[x, bit] for x in prefix]
            assert ones.tolist() == [seen[x | 1, bit] for x in prefix]


def test_mixed_costs_equal_a_plain_version():
    """Each byte's cost, bit by bit from counted prefixes, with the weights and refinement that training gave."""
    draw = np.random.Generator(np.random.PCG64(6))
    text = draw.choice(np.frombuffer(b"the cat sat on a mat. ", np.uint8), 1_500)
    grams = lm_scoring.byte_grams(text, np.array([0, 700, 1_500]))
    kinds, uses = np.unique(grams[:700], return_counts=True)
    tallies = [tally(kinds, uses, order) for order in ORDERS]
    weights, shifts = lm_scoring.train_mixers(draw.permutation(grams[:700]), tallies)
    assert np.abs(shifts).max() > 0.1
    counts = Counter()
    for gram, n in zip(kinds.tolist(), uses.tolist(), strict=True):
        for order in ORDERS:
            for bit in range(8):
                counts[order, bit, (gram & ((1 << 8 * (order + 1)) - 1)) >> bit] += n
    some = grams[::37]
    expected = []
    for gram in some.tolist():
        costs = [0.0, 0.0]
        for bit in reversed(range(8)):
            seen = [[counts[order, bit, ((gram & ((1 << 8 * (order + 1)) - 1)) >> bit) & ~1 | one] for one in (0, 1)] for order in ORDERS]
            logit = [math.log((ones + 0.1) / (zeros + 0.1)) for zeros, ones in seen]
            level = [min(15, int(math.log2(1 + zeros + ones))) for zeros, ones in seen]
            for k, gate in enumerate(((256 | gram & 255) >> (bit + 1), level[-1] * 16 + level[-2])):
                x = sum(w * y for w, y in zip(weights[k][gate], logit, strict=True))
                x += shifts[k][gate][max(0, min(23, int(x + 12)))]
                one = min(max(1 / (1 + math.exp(-x)), 1e-5), 1 - 1e-5)
                costs[k] -= math.log2(one if gram >> bit & 1 else 1 - one)
        expected.append(costs)
    np.testing.assert_allclose(lm_scoring.byte_costs(some, tallies, weights, shifts), expected, rtol=2e-3, atol=2e-3)


def test_mixers_learn_from_every_training_byte(monkeypatch):
    draw = np.random.Generator(np.random.PCG64(8))
    text = draw.choice(np.frombuffer(b"the cat sat on a mat. ", np.uint8), 900)
    every = lm_scoring.byte_grams(text, np.array([0, 900]))
    gram, uses = np.unique(every, return_counts=True)
    tallies = [tally(gram, uses, order) for order in ORDERS]
    for one, other in zip(lm_scoring.train_mixers(every, tallies), lm_scoring.train_mixers(gram, tallies, uses), strict=True):
        np.testing.assert_allclose(one, other, atol=1e-6)

    learnt, train = [], lm_scoring.train_mixers
    monkeypatch.setattr(lm_scoring, "train_mixers", lambda gram, tallies, uses: learnt.append(uses.sum()) or train(gram, tallies, uses))
    row = [False, 0, 0, packed(gram), packed((uses * 1000).astype(np.int32))]
    table = pa.Table.from_batches([pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, lm_scoring._REQUEST, strict=True)], schema=lm_scoring._REQUEST)])
    lm_scoring._answers(SimpleNamespace(value=tallies[:2]))((pa.scalar(False), pa.scalar(0)), table)
    assert learnt == [900_000]


def test_columns_of_blocks_never_meet_in_one_bucket():
    """Whatever the number of buckets, also one that divides the distance between the blocks of two tasks."""
    ids, gram = pa.array([1, 2]), np.array([5, 1 << 60], np.uint64)
    heads = [
        address(task << 32 | block, 256, gram, [gram.astype(np.uint32)] * 2, [[ids]] * 4, np.zeros(2, np.uint32), ngram_join._REQUEST).column("bucket")[-1].as_py()
        for task in range(40) for block in range(3)
    ]
    assert len(set(heads)) == 120 and max(heads) < 0


def test_languages_of_held_out_documents(spark, medium):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    held = queries.document_languages(spark, medium).where("held_out").collect()
    assert np.mean([labels[r.doc_id] == r.lang_pred for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in held)


def test_languages_of_odd_texts(docs):
    found = docs.select("doc_id", "text", language_of("text", train_language_trees(docs), docs).alias("f")).collect()
    assert len(found) == docs.count()
    assert all((r.f.language == "und") == (not re.search("[a-zA-Z]", r.text or "")) for r in found)


def test_quality_of_held_out_documents(spark, medium):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{medium}/labels.parquet").collect()}
    held = [r for r in queries.document_quality(spark, medium).where("held_out").collect() if r.doc_id in labels]
    assert np.mean([labels[r.doc_id] == r.predicted for r in held]) > 0.9


def test_quality_without_positives_is_undecided(spark, docs):
    weights = train_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in docs.select(quality_of("text", weights)).collect()} == {0.5}


def test_quality_of_a_text_depends_on_it_alone(spark, docs):
    """The same texts in another order, and alone, have the same scores."""
    weights = np.random.Generator(np.random.PCG64(4)).normal(size=len(train_quality_model(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int"))))
    scores: dict = {}
    for table in (docs.repartition(1), docs.orderBy(F.desc("text")), docs.repartition(40)):
        for row in table.select("text", quality_of("text", weights).alias("score")).collect():
            scores.setdefault(row.text or "", set()).add(row.score)
    assert len(scores) > 20
    assert all(max(found) - min(found) < 1e-6 for found in scores.values())


def test_packing_places_every_byte_once(docs):
    pieces = pack_sequences(docs, window=7).collect()
    assert sum(p.length for p in pieces) == sum(len((r.text or "").encode()) + 1 for r in docs.collect())
    bins = {}
    for p in pieces:
        bins.setdefault(p.sequence, []).append(p)
    for held in bins.values():
        end = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert held[0].capacity == min(c for c in CAPACITIES if c >= end)


def test_shards_keep_equal_texts_and_have_no_gaps(docs):
    rows = assign_shards(docs, shards=4).collect()
    assert len(rows) == docs.count()
    slots, homes = {}, {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_cuts_have_the_smallest_largest_shard():
    draw = np.random.Generator(np.random.PCG64(1))
    for _ in range(40):
        sizes, shards = draw.integers(1, 20, draw.integers(1, 9)), int(draw.integers(1, 5))
        made = np.split(sizes, minimax_cuts(sizes, shards)[1:])
        best = min(
            max(sum(p) for p in np.split(sizes, cuts)) for n in range(min(shards, len(sizes))) for cuts in combinations(range(1, len(sizes)), n)
        )
        assert max(sum(p) for p in made) == best


def test_pieces_equal_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    coded = docs.withColumn("ids", encode_pieces("text", path, docs))
    for r in coded.withColumn("back", decode_pieces("ids", path, docs)).collect():
        assert r.ids == (None if r.text is None else library.encode(r.text))
        assert r.back == r.text


def test_columns_of_one_model_share_it(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert sentencepieces._model(path, docs) is sentencepieces._model(path, docs.limit(1))


def test_licences_of_notices(spark):
    texts = [
        ("Some words.\nReleased under the MIT License.\nMore words", ["MIT"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3"]),
        ("// SPDX-License-Identifier: Apache-2.0\n", ["Apache-2.0"]),
        ("Redistribution and use in source and binary forms are permitted. Redistributions of source code must retain the above "
         "copyright notice. Redistributions in binary form must reproduce the above copyright notice.", ["BSD-2-Clause"]),
        ("This project is licensed under the MIT License - see the LICENSE.md file for details.", ["MIT"]),
        ("This software is released under the Apache 2.0 license.", ["Apache-2.0"]),
        ("Content is available under CC BY-SA 4.0 unless otherwise noted.", ["CC-BY-SA-4.0"]),
        ("Cars are available under the mitigated licence. He spoke of the MIT License with joy.", []),
        ("A driving license is needed here. There is no warranty for that.", []),
        ("", []),
        (None, []),
    ]
    frame = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "id int, text string")
    got = {r.id: r.f.licenses for r in frame.select("id", licenses_of("text").alias("f")).collect()}
    assert got == {i: names for i, (_, names) in enumerate(texts)}


AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.'
BSD = """Copyright (c) 2020, Example Inc.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
    * Redistributions of source code must retain the above copyright notice,
      this list of conditions and the following disclaimer.
    * Redistributions in binary form must reproduce the above copyright notice,
      this list of conditions and the following disclaimer in the documentation
      and/or other materials provided with the distribution.
"""
NO_ENDORSEMENT = """    * Neither the name of Example Inc. nor the names of its contributors may
      be used to endorse or promote products derived from this software without
      specific prior written permission.
"""
ISC = f"""Copyright (c) 2020, Example

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

{AS_IS}"""
MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

{AS_IS}"""


@pytest.mark.parametrize("mark", ["", " * ", "# "])
def test_every_sentence_of_a_notice_counts(mark):
    conditions = ["source-and-binary", "keep-in-source", "keep-in-binary"]
    notices = [
        (BSD, ["BSD-2-Clause"], conditions),
        (BSD + NO_ENDORSEMENT, ["BSD-3-Clause"], [*conditions, "no-endorsement"]),
        (ISC, ["ISC"], ["use-copy-modify", "as-is"]),
        (MIT, ["MIT"], ["free-of-charge", "notice-in-copies", "as-is"]),
    ]
    for notice, names, sentences in notices:
        text = "\n".join(mark + line for line in notice.split("\n"))
        assert LicenseRules().scan(text) == (names, sentences)


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GNU = """This {} is free software{} you can redistribute it and/or modify
it under the terms of the GNU {} as published by
the Free Software Foundation; either version {} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY."""


@pytest.mark.parametrize("mark", ["", " * ", "// "])
@pytest.mark.parametrize(
    ("notice", "name"),
    [
        (APACHE, "Apache-2.0"),
        ("The ASF licenses this file\nto you under the Apache License, Version 2.0 (the\n\u201cLicense\u201d); you may not use this file except in compliance\nwith the License.", "Apache-2.0"),
        (GNU.format("program", ";", "General Public License", 2), "GPL-2+"),
        (GNU.format("program", ":", "General Public License", 3), "GPL-3+"),
        (GNU.format("library", ";", "Lesser General Public\nLicense", "2.1"), "LGPL-2.1+"),
        (GNU.format("library", ";", "Library General Public\nLicense", "2"), "LGPL-2+"),
        (GNU.format("program", ":", "Affero General Public License", 3), "AGPL-3+"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.", "MPL-2.0"),
        ("This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at https://www.eclipse.org/legal/epl-2.0/", "EPL-2.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("To the extent possible under law, the author has waived all copyright\nand related or neighboring rights to this work.", "CC0-1.0"),
        ("BSD 3-Clause License\n\n" + BSD + NO_ENDORSEMENT, "BSD-3-Clause"),
        ("MIT License\n\n" + MIT, "MIT"),
        ("ISC License\n\n" + ISC, "ISC"),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.", "0BSD"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ],
)
def test_published_notices_name_their_licence(notice, name, mark):
    text = "\n".join(mark + line for line in notice.split("\n"))
    assert LicenseRules().scan(text)[0] == [name]


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert near_duplicate_groups(none).isEmpty()
    assert language_model_scores(none, F.lit(True)).isEmpty()
    assert pack_sequences(none).isEmpty()
    assert assign_shards(none).isEmpty()
    assert none.select(language_of("text", train_language_trees(none), none)).isEmpty()


def test_addressing_ngrams_needs_little_memory(monkeypatch):
    """Executors share their memory with the workers that hash texts; the texts are made-up numbers."""
    monkeypatch.setattr(ngram_join, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    draw = np.random.Generator(np.random.PCG64(6))
    texts = [" ".join(map(str, draw.integers(0, 1 << 20, 600))) for _ in range(1_700)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1_700)), pa.array(range(1_700)), pa.array(texts)], names=["id", "text_key", "text"])
    tracemalloc.start()
    sent = sum(len(x) for b in ngram_join._requests(5, 4)(iter([batch])) for x in b.column("gram").to_pylist() if x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sent == 4 * 1_700 * 596
    assert peak < 80 << 20
