"""Operators on texts against plain computations over small made-up documents."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import exact, overlap, passages
from strata.llm.text import hashed_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, keep_id string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, and odd rows."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)] + ["Éa", "ß", " x"]
    passage = " ".join(draw.choices(words, k=60))
    found = {}
    for i in range(120):
        text = draw.choices(words, k=draw.choice([1, 3, 12, 13, 14, 60, 300]))
        if i % 7 == 0:
            text[len(text) // 2 : len(text) // 2] = passage.split()
        found[i] = " ".join(text)
    for i in range(120, 180):
        text = found[draw.randrange(120)].split()
        for _ in range(draw.choice([0, 1, 2, 5])):
            text[draw.randrange(len(text))] = draw.choice(words)
        found[i] = draw.choice(["  ", "\n", "\t "]).join(text)
    found |= {180: None, 181: "", 182: " \n\t", 183: "a" * 5000, 184: " ".join(draw.choices(words, k=60000)), 185: "a", 186: "A"}
    found |= {i: found[0] for i in range(200, 260)}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, "xx", "clash") for i, text in texts.items()], SCHEMA).repartition(5)


def linked(sets, percent):
    holders, above = defaultdict(list), {i: i for i in sets}

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    for i, own in sets.items():
        for j, shared in Counter(j for x in own for j in holders[x]).items():
            if 100 * shared >= percent * (len(own) + len(sets[j]) - shared):
                a, b = sorted((top(i), top(j)))
                above[b] = a
        for x in own:
            holders[x].append(i)
    return {i: top(i) for i in sets}


def check_groups(docs, texts, width, percent):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    groups = linked(sets, percent)
    found = overlap.near_copies(docs, width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), groups[i]) for i, s in sets.items()}
    assert len(found) == len(texts)
    return groups


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (1, 50), (2, 100)])
def test_groups_of_near_copies_equal_a_comparison_of_all_pairs(docs, texts, width, percent):
    check_groups(docs, texts, width, percent)


def test_long_chains_of_near_copies_keep_links_that_miss_the_first_document(spark, monkeypatch):
    """Made-up texts that drift away from the first one, with steps too large for a link in between."""
    monkeypatch.setattr(overlap, "BLOCK", 8)
    draw = random.Random(9)
    text, texts = [f"w{draw.randrange(5000)}" for _ in range(240)], {}
    for i in range(90):
        for _ in range(9 if i % 15 == 14 else 1):
            text[draw.randrange(len(text))] = f"w{draw.randrange(5000)}"
        texts[i] = " ".join(text)
    docs = spark.createDataFrame([(i, text, "xx", "clash") for i, text in texts.items()], SCHEMA).repartition(3)
    groups = check_groups(docs, texts, 4, 85)
    assert 1 < len(set(groups.values())) < 30


def test_common_phrases_do_not_string_different_texts_together(spark, monkeypatch):
    """Made-up texts that share one word in 32 with each of 32 others: no text has to meet them all."""
    monkeypatch.setattr(overlap, "BLOCK", 8)
    staged, stage = [], overlap.stage

    def recorded(spark, df, purpose):
        kept = stage(spark, df, purpose)
        staged.append((purpose, kept[0].count()))
        return kept

    monkeypatch.setattr(overlap, "stage", recorded)
    draw, pools = random.Random(2), defaultdict(list)
    for i in range(8000):
        _, sizes, words = next(hashed_words(pa.array([f"w{i}"])))
        pools[int(overlap.shingle_sets(words, sizes, 1)[1][0]) >> 59].append(f"w{i}")
    texts = defaultdict(list)
    for pool in pools.values():
        order = draw.sample(range(64), 64)
        for at, i in enumerate(order):
            texts[i] += pool[3 * (at // 2) : 3 * (at // 2) + 3]
    texts = {i: " ".join(words) for i, words in texts.items()} | {64: " ".join(texts[9]) + " more"}
    docs = spark.createDataFrame([(i, text, "xx", "clash") for i, text in texts.items()], SCHEMA).repartition(3)
    groups = check_groups(docs, texts, 1, 80)
    assert groups[64] == 9 and len(set(groups.values())) == 64
    assert [n for purpose, n in staged if purpose == "long-chains"] == [1, 0]


def test_words_under_repeated_windows_go(docs, texts):
    first, want = {}, {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        want[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    found = passages.cut_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == want
    assert all(sum(x.stop - x.start for x in r.removed) == r.n_removed for r in found)
    assert {r.keep_id for r in found} == {"clash"}


def test_rows_without_id_are_not_gathered_in_one_task(spark):
    rows = spark.createDataFrame([(None, text, None, None) for text in ["a  b " * 20, None] for _ in range(40)], SCHEMA).repartition(4)
    found = passages.cut_repeated_passages(rows).withColumn("task", F.spark_partition_id()).collect()
    assert Counter((r.n_words, r.n_removed, r.kept_text, len(r.removed)) for r in found) == {(40, 0, "a b " * 19 + "a b", 0): 40, (0, 0, "", 0): 40}
    assert len({r.task for r in found if r.text}) == 4


def test_exact_copies(docs, texts):
    same = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text in texts.items()}
    groups = defaultdict(list)
    for i, text in same.items():
        groups[text].append(i)
    want = {i: (min(groups[x]), len(groups[x]), i == min(groups[x]), hashlib.sha256(x.encode()).hexdigest()) for i, x in same.items()}
    found = exact.copy_groups(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == want
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({min(g) for g in groups.values()})


def test_repeated_ids_rows_without_id_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b c", None, None), (1, "a b c", None, None), (None, "a b c", None, None), (2, "a b c", None, None)], SCHEMA)
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in exact.copy_groups(rows).collect()) == [
        (0, 1, 4, False), (1, 1, 4, True), (1, 1, 4, True), (2, 1, 4, False)
    ]
    assert [r.doc_id for r in exact.drop_copies(rows).collect()] == [1]
    assert sorted((r.doc_id or 0, r.component_id) for r in overlap.near_copies(rows).collect() if r.doc_id) == [(1, 1), (1, 1), (2, 1)]
    assert passages.cut_repeated_passages(rows).count() == 4
    empty = rows.where("false")
    for result in (exact.copy_groups(empty), exact.drop_copies(empty), overlap.near_copies(empty), passages.cut_repeated_passages(empty)):
        assert result.count() == 0
