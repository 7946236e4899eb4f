import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.ranking import top_k
from strata.plans.specs import run_load_specs


def test_top_k_matches_a_plain_window(spark):
    rng = random.Random(3)
    rows = [(("hot" if rng.random() < 0.6 else rng.choice(["a", "b"])), f"s{rng.randrange(300)}", rng.randrange(50)) for _ in range(4000)]
    df = spark.createDataFrame(rows, "g string, s string, v int").groupBy("g", "s").agg(F.sum("v").alias("v"))
    order = [F.col("v").desc(), F.col("s").asc()]
    got = top_k(df, ["g"], order, 5, ["s"], buckets=16)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 5")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(got.columns).collect()))


def test_control_table_runs_every_spec(spark, sf0001):
    report = {r.spec_id: r for r in run_load_specs(spark, sf0001).collect()}
    assert sorted(report) == list(range(1, 9))
    assert all(report[i].status == "ok" for i in range(1, 8))
    assert report[8].status == "failed" and report[8].message
    assert report[4].n_rows > 0 and report[6].n_rows > 0
