"""The stages of the corpus pipeline on made-up documents, with columns named like those the operators add."""

import random

import corpus_pipeline
from strata.workspace import new_dir

SCHEMA = "doc_id long, text string, n_chars long, score string, n_words string, kept_text string"


def test_stages_keep_clean_documents_and_their_columns(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(5000)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    base, passage = prose(200), prose(60)
    texts = {i: prose(100) for i in range(10, 60)}
    texts |= {1: base, 2: base.replace(" ", "  "), 3: base + " end", 4: f"{prose(80)} {passage} {prose(80)}", 5: f"{prose(90)} {passage}", 6: None, 7: "", 8: "short"}
    # Labelled insults made up for the test.
    texts |= {i: f"{prose(30)} vile scum {prose(30)} vile scum" for i in range(100, 140)}
    docs = spark.createDataFrame([(i, t, len(t or ""), f"s{i}", f"n{i}", f"k{i}") for i, t in texts.items()], SCHEMA)
    data = new_dir(spark, "pipeline-test")
    labels = [(i, 1, int(i >= 100)) for i in texts if i >= 10]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{data}/labels.parquet")

    found = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = spark.createDataFrame(stage(spark, docs, data).toArrow(), SCHEMA)
        found[name] = {r.doc_id: r for r in docs.collect()}
        assert all((r.score, r.n_words, r.kept_text) == (f"s{i}", f"n{i}", f"k{i}") for i, r in found[name].items())
    clean = {i for i in texts if i < 100}
    assert set(found["toxicity"]) == clean
    assert set(found["exact dedup"]) == clean - {2, 7}
    assert set(found["n-gram Jaccard join"]) == clean - {2, 3, 7}
    last = found["substring dedup"]
    assert last[5].text == texts[5].removesuffix(" " + passage) and last[5].n_chars == len(last[5].text)
    assert all(r.text == texts[i] and r.n_chars == len(texts[i] or "") for i, r in last.items() if i != 5)
