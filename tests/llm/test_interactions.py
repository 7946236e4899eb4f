"""Every order of the filters, applied one after the other to made-up documents."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from strata.llm import interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NAMES = "ABCDE"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with copies across sources, repeated rows, and odd rows."""
    draw = random.Random(12)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "A B C", "# x"]
    for _ in range(60):
        text = draw.choices(words[: draw.choice([20, 300])], k=draw.choice([20, 49, 50, 51, 120]))
        if draw.random() < 0.3:
            text = [w.upper() for w in text]
        if draw.random() < 0.3:
            text.append("|")
        texts.append(" ".join(text))
    found = [(i, draw.choice(texts), draw.choice(["a", "b", "", None])) for i in range(400)]
    found += found[:3] + [(None, texts[7], "a"), (None, "only without id", "b"), (None, "only without id", "b")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 400, 2)] + [(4, 1, 1), (4, 0, 0), (None, 1, 1), (9999, 1, 1)]
    return found, labels


def fails(text):
    words = WORD.findall(text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }


def plain(rows, labels):
    """Apply the filters in each order, document by document."""
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    least = {}
    for i, text, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    judged = []
    for i, text, part in rows:
        text = text or ""
        copy = text in least and (i is None or least[text] < i)
        judged.append((part or "", i, {name for name, bad in (fails(text) | {"E": copy}).items() if bad}))
    found, shares = Counter(), Counter()
    for part in {p for p, _, _ in judged}:
        own = [(i, bad) for p, i, bad in judged if p == part]
        for order in map("".join, permutations(NAMES)):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(i, bad) for i, bad in left if name in bad]
                left = [(i, bad) for i, bad in left if name not in bad]
                failing = sum(name in bad for _, bad in own)
                found[part, order, step] = (
                    len(left), len(gone), failing - len(gone), sum(bad == {name} for _, bad in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                )
                shares[part, name] += len(gone)
    return {(part, order, step): (*x, shares[part, order[step - 1]]) for (part, order, step), x in found.items()}


def test_every_step_of_every_order(spark, rows):
    docs = spark.createDataFrame([(*row, "clash") for row in rows[0]], "doc_id long, text string, source string, failed string").repartition(4)
    labels = spark.createDataFrame(rows[1], "doc_id long, quality int, toxic int")
    found = interactions.audit(interactions.failures(docs, labels), NAMES).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == plain(*rows)
    assert len(found) == 3 * 600
    assert interactions.audit(interactions.failures(docs.where("false"), labels), NAMES).count() == 0


def test_fields_do_not_run_over():
    most = (1 << 62) + 12345
    removed = interactions.unpacked(interactions.packed(0b11111, NAMES) * most, NAMES)
    assert (removed[:, 0] == most).all() and (removed[:, 1:] == 0).all()
    with pytest.raises(ValueError):
        interactions.orders("ABCDEFG")
