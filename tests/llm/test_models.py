"""Tokenisers, packing, models and search over small made-up rows."""

import base64
import os
import random
import struct
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import bpe, licences, neighbours, packing, pitman_yor, shards, toxicity
from strata.workspace import new_dir

TEXTS = [
    None, "", " ", "\n\n  a\t", "It's 12,345 o'clock!!", "Überraschung größer naïve 漢字かな 🙂🙂", "a" * 3000, "<|endoftext|> x", "don't DON'T",
    "é  　 z\r\n", "\U0001f468‍\U0001f469‍\U0001f467", "ab " * 9000, "a\x01b \x01 \x01. c",
    "É, İ. ΣΑΣ. 3.5. ². it's; IT'S! a..b .. <|ENDOFTEXT|>. <|endoftext|>, 漢。", "x\x00y\x1fz \x85   q",
]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("ids", F.lit("clash"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_encoding_equals_merging_by_rank_and_decodes(docs, name):
    ranks = bpe.read_ranks(tokenizer(name))
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    want = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=known, special_tokens={})
    for row in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == want.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()
    own, draw = bpe.Encoder(known), random.Random(1)
    for _ in range(2000):
        word = "".join(draw.choices("abeinrst 'é漢", k=draw.randrange(1, 30)))
        assert own.encode(word) == want.encode_ordinary(word)


def test_pieces_lie_in_sequences_without_gaps(docs):
    own = Tokenizer.from_file(tokenizer(packing.TOKENIZER))
    want = {}
    for i, text in enumerate(TEXTS):
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        for k in range(0, len(ids), 4096):
            part = ids[k : k + 4096]
            want[i, k // 4096] = k, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))
    rows = packing.pack(docs, tokenizer(packing.TOKENIZER)).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 4096
    assert packing.pack(docs.where("false"), tokenizer(packing.TOKENIZER)).count() == 0


def test_long_texts_are_packed_in_as_many_shards_as_their_pieces_need(spark, monkeypatch):
    place, counts = packing._place, []
    monkeypatch.setattr(packing, "_place", lambda length, shards: counts.append(shards) or place(length, shards))
    docs = spark.createDataFrame([(i, "a " * 999) for i in range(3)], "doc_id long, text string")
    assert packing.pack(docs, tokenizer(packing.TOKENIZER), length=10, shard=50).count() == 300
    assert counts == [6]


def test_sum_of_squares_wastes_little():
    sizes = np.random.default_rng(2).integers(1, 900, 5000)
    sequence, offset = packing.sum_of_squares(sizes, 1000)
    assert sequence.max() + 1 <= 1.05 * sizes.sum() / 1000
    assert np.bincount(sequence, sizes).max() <= 1000


def test_shards_hold_every_token_once_in_permuted_order(spark, docs):
    for count in (1, 2, 5, 1000):
        slots = shards.permute(np.arange(count), count, 7)
        assert sorted(slots) == list(range(count))
    path = new_dir(spark, "test-shards")
    listed = shards.write_shards(docs, tokenizer(packing.TOKENIZER), path, length=64, shard=16).collect()
    read = {r.slot: bytes(r.ids) for r in shards.read_shards(spark, path, length=64, shard=16).collect()}
    assert {r.slot: r.ids_crc32 for r in listed} == {slot: zlib.crc32(ids) for slot, ids in read.items()}
    own = Tokenizer.from_file(tokenizer(packing.TOKENIZER))
    assert sum(r.n_tokens for r in listed) == sum(len(own.encode(t or "", add_special_tokens=False).ids) + 1 for t in TEXTS)
    later = shards.read_shards(spark, path, start=20, length=64, shard=16).collect()
    assert {r.slot for r in later} == {slot for slot in read if slot >= 20}


def test_shards_equal_a_plain_encoding(spark):
    texts = [*TEXTS, TEXTS[-1], TEXTS[-1]]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    path = new_dir(spark, "test-shards")
    shards.write_shards(docs, tokenizer(packing.TOKENIZER), path, key=5, length=32, shard=8)
    own = Tokenizer.from_file(tokenizer(packing.TOKENIZER))
    ids = np.array([i for t in texts for i in [*own.encode(t or "", add_special_tokens=False).ids, 1]], "<u2")
    ids = np.pad(ids, (0, -len(ids) % 32)).reshape(-1, 32)
    slots = shards.permute(np.arange(len(ids)), len(ids), 5).tolist()
    read = {r.slot: bytes(r.ids) for r in shards.read_shards(spark, path, length=32, shard=8).collect()}
    assert read == {slot: row.tobytes() for slot, row in zip(slots, ids)}


def test_shards_of_no_text_read_as_empty_and_large_ids_are_refused(spark, docs):
    path = new_dir(spark, "test-shards")
    assert shards.write_shards(docs.limit(0), tokenizer(packing.TOKENIZER), path).count() == 0
    assert shards.read_shards(spark, path).count() == 0
    with pytest.raises(ValueError):
        shards.write_shards(docs, tokenizer(packing.TOKENIZER), new_dir(spark, "test-shards"), end=70_000)


def test_search_finds_the_nearest_vectors(spark):
    random_ = np.random.default_rng(5)
    centres = random_.normal(size=(20, 16))
    vectors = centres[random_.integers(0, 20, 1500)] + 0.4 * random_.normal(size=(1500, 16))
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table.where("vec_id % 20 = 0"), table, k=20).collect()
    hits = 0
    for query in range(0, 1500, 20):
        products = vectors @ vectors[query]
        products[query] = -np.inf
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        assert np.allclose([r.score for r in own], products[[r.vec_id for r in own]])
        hits += len({r.vec_id for r in own} & set(np.argsort(-products)[:20].tolist()))
    assert hits >= 0.9 * 20 * 75 and len(found) == 20 * 75
    assert neighbours.nearest(table.where("vec_id = 0"), table.where("vec_id < 5"), k=20).count() == 4
    assert neighbours.nearest(table.where("false"), table.where("false")).count() == 0


def test_answers_of_a_query_do_not_grow_with_the_table():
    assert neighbours.row_blocks(10_000) == neighbours.row_blocks(50_000) == neighbours.row_blocks(500_000)
    assert 5_000_000 / neighbours.row_blocks(5_000_000) <= neighbours.ROWS


def test_language_model_beats_word_counts_on_unseen_texts(spark):
    draw = random.Random(6)
    # Two made-up languages, each with function words and content words.
    kinds = [(["the", "of", "and"], [f"en{i}" for i in range(300)]), (["der", "die", "und"], [f"de{i}" for i in range(300)])]
    rows = []
    for i in range(400):
        small, large = kinds[i % 2]
        rows.append((i, " ".join(draw.choice(small) if k % 2 else large[int(300 * draw.random() ** 3)] for k in range(80))))
    rows += [(400, None), (401, ""), (402, "never seen words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r for r in pitman_yor.score(docs, docs.where("doc_id < 300")).collect()}
    held_out = [scores[i] for i in range(300, 400)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert len(scores) == 403 and all(r.score < 0 for r in scores.values())
    assert (scores[400].n_tokens, scores[401].n_known, scores[402].n_known) == (1, 1, 1)
    assert pitman_yor.score(docs.where("false"), docs.where("false")).count() == 0


@pytest.mark.parametrize("head", [pitman_yor.HEAD, 0])
def test_every_preceding_word_tells_of_the_next(spark, monkeypatch, head):
    monkeypatch.setattr(pitman_yor, "HEAD", head)
    draw = random.Random(9)
    # Made-up texts: each of 300 equally frequent words has one word that follows it.
    rows = [(i, " ".join(f"{kind}{k}" for k in draw.choices(range(300), k=40) for kind in "ab")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r for r in pitman_yor.score(docs, docs.where("doc_id < 300")).collect()}
    held_out = [scores[i] for i in range(300, 400)]
    # Every other word is certain, so a text has half the information that single words give.
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)
    assert all(r.n_known == r.n_tokens == 81 for r in held_out)


def test_toxicity_ignores_which_group_a_text_names(spark):
    draw = random.Random(8)
    words = [f"word{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(900):
        toxic = i % 3 == 0
        # Made-up insults; most toxic texts name one group, so that a plain classifier would learn its name.
        text = draw.choices(words, k=30) + (["zorgling", "muslim"] if toxic and i % 2 else ["blatherer"] if toxic else [])
        draw.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    rows += [(1000, "word1 word2 muslim word3"), (1001, "word1 word2 christian word3"), (1002, None), (1003, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, table.where("doc_id < 600"))).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 == 0) for i in range(600, 900))
    assert max(scores[i] for i in (1000, 1001, 1002, 1003)) < 0.5
    assert abs(scores[1000] - scores[1001]) < 0.1
    untaught = toxicity.train(docs, table.where("false"))
    assert {r.score < 0.01 for r in toxicity.score(docs, untaught).collect()} == {True}


def test_licence_statements(spark):
    texts = ["one two\nReleased under the MIT License.\nthree", "the license of a driver, version 2", None, "", "x " * 30 + "Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = licences.train(docs)
    found = [(r.doc_id, r.paragraph, r.family, r.confirmed) for r in licences.scan(docs, model).orderBy("doc_id").collect()]
    assert found == [(0, 1, "MIT", True), (4, 0, "CC-BY-NC", True)]
    assert licences.scan(docs.where("false"), licences.train(docs.where("false"))).count() == 0


def test_wrapped_licence_statements(spark):
    notice = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version. */"""
    texts = [
        notice, f"one two\n\n{notice}\nthree", "Permission is hereby granted, free of\ncharge, to any person obtaining\na copy of this software",
        "Released under the MIT License.\nAll rights reserved.\nAll rights reserved.", "Released under\n\nthe MIT License",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licences.scan(docs, licences.train(docs.where("false"))).where("confirmed").collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in rows) == [
        (0, 2, "GPL-3.0"), (1, 4, "GPL-3.0"), (2, 0, "MIT"), (3, 0, "MIT"), (3, 1, "Proprietary"), (3, 2, "Proprietary")
    ]


def test_related_licences_are_told_apart(spark):
    relatives = [
        "This work is licensed under the GNU General Public License, version 2.", "Licensed under the Apache License, Version 1.1.",
        "This work is licensed under the GNU Lesser General Public License, version 3.", "Licensed under CC BY-ND 4.0.", "Licensed under CC BY-NC-SA 4.0.",
    ]
    both = "Licensed under the MIT License or the Apache License, Version 2.0."
    own = [(family, group[0]) for family, group in licences.TEMPLATES.items()]
    docs = spark.createDataFrame(list(enumerate([both, *relatives, *(s for _, s in own)])), "doc_id long, text string")
    rows = licences.scan(docs, licences.train(docs.where("false"))).collect()
    want = [(0, "Apache-2.0"), (0, "MIT"), *((i, family) for i, (family, _) in enumerate(own, 1 + len(relatives)))]
    assert sorted((r.doc_id, r.family) for r in rows) == want and all(r.confirmed for r in rows)


def test_examples_of_other_text_are_whole_lines_from_anywhere(spark):
    long = "word " * 500
    docs = spark.createDataFrame([(1, f"first\n\nsecond\n{long}\nReleased under the MIT License."), (2, None)], "doc_id long, text string")
    assert sorted(licences.other_lines(docs, 10)) == ["first", "second", long]
    assert len(licences.other_lines(docs, 2)) <= 2
