"""Quality rules against a plain computation over made-up texts."""

import random
import re
from collections import Counter

import pytest

from strata.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, words string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with repeated windows, repeated lines, symbols and capitals, and odd rows."""
    draw = random.Random(11)
    few, many = [f"w{i}" for i in range(4)], [f"wörter{i}" for i in range(900)] + ["#a", "$%", "|", "12", "ABC", "ÉÀ", " ", "字"]
    found = {}
    for i in range(150):
        words = draw.choices(few if i % 3 == 0 else many, k=draw.choice([1, 4, 5, 6, 9, 10, 11, 40, 400]))
        if i % 3 == 1:
            words = words * 2
        found[i] = "".join(w + draw.choice([" ", " ", "  ", "\n", "\t", "\r\n", "\n\n"]) for w in words)
    found |= {150: None, 151: "", 152: " \n\x0b", 153: "x" * 50000, 154: " ".join(draw.choices(many, k=50000)), 155: "a\nb\na\n a\na"}
    return found


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_lines": len(lines),
        "n_letter_words": sum(any(c.isalpha() for c in w) for w in words),
        "n_capitals": sum(c.isupper() for c in text),
    }


@pytest.fixture(scope="module")
def judged(spark, texts):
    rows = spark.createDataFrame([(i, text, "clash", None) for i, text in texts.items()], SCHEMA)
    return spark.createDataFrame(quality.ledger(rows).toArrow())


def test_measures_and_bits_equal_a_plain_computation(judged, texts):
    found = {r.doc_id: r.asDict() for r in judged.collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        want = plain(text)
        want["failed"] = sum(1 << k for k, rule in enumerate(quality.RULES.values()) if eval(rule.replace("=", "=="), {}, want))
        assert found[i] == {"doc_id": i} | want, text and text[:80]


@pytest.mark.parametrize("policy", quality.POLICIES)
def test_ablation_equals_leaving_each_rule_out(judged, policy):
    failed = [{rule for k, rule in enumerate(quality.RULES) if r.failed >> k & 1} & set(quality.POLICIES[policy]) for r in judged.collect()]
    assert judged.where(quality.rejected(policy)).count() == sum(map(bool, failed))
    found = {r.rule: (r.n_failed, r.n_alone, r.n_kept) for r in quality.ablation(judged, policy).collect()}
    kept = sum(not f for f in failed)
    assert found == {
        rule: (sum(rule in f for f in failed), sum(not f - {rule} for f in failed) - kept, kept) for rule in quality.POLICIES[policy]
    }


def test_repeated_rows_rows_without_id_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b", None, None), (1, "a b", None, None), (None, None, None, None)], SCHEMA)
    assert sorted((r.doc_id or 0, r.n_words) for r in quality.ledger(rows).collect()) == [(0, 0), (1, 2), (1, 2)]
    empty = quality.ledger(rows.where("false"))
    assert empty.count() == 0 and quality.ablation(empty).count() == 0
