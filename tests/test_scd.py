import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.scd import merge_scd1_state, scd1_current, scd1_state, scd2_merge, scd2_versions
from strata.operators.sequence import neighbors
from strata.plans import accounts
from tests.fixtures import t

FEED_SCHEMA = "account_id bigint, changed_at timestamp, op string, tier string, city string, email string"


def versions(df):
    return sorted(((r.account_id, r.tier, r.city, r.valid_from, r.valid_to, r.is_current) for r in df.collect()), key=repr)


def test_events_dimension_counts(spark, sf0001, sf001):
    for data_dir, n, current in ((sf0001, 802, 15), (sf001, 8016, 150)):
        dim = accounts.events_scd2(spark, data_dir)
        assert dim.count() == n
        assert dim.where("is_current").count() == current


def test_feed_rules(spark):
    feed = [
        (1, t(2024, 1, 1), "I", "basic", "A", None),
        (1, t(2024, 1, 1), "I", "basic", "A", None),  # exact resend
        (1, t(2024, 1, 2), "U", "basic", "A", None),  # no change
        (1, t(2024, 1, 3), "U", "plus", "A", None),
        (1, t(2024, 1, 3), "U", "basic", "A", None),  # tie on time: greatest tier wins
        (1, t(2024, 1, 4), "D", None, None, None),
        (1, t(2024, 1, 5), "I", "plus", "A", None),  # reopen after delete
        (2, t(2024, 1, 1), "I", None, None, None),
        (2, t(2024, 1, 2), "U", None, None, None),  # NULL equals NULL
        (2, None, "U", "pro", "B", None),  # no time: ignored
    ]
    dim = scd2_versions(spark.createDataFrame(feed, FEED_SCHEMA), "account_id", "changed_at", ["tier", "city"], "op")
    assert versions(dim) == [
        (1, "basic", "A", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3), False),
        (1, "plus", "A", dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 4), False),
        (1, "plus", "A", dt.datetime(2024, 1, 5), None, True),
        (2, None, None, dt.datetime(2024, 1, 1), None, True),
    ]


def test_split_loads_equal_one_load(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/account_changes.parquet")
    whole = scd2_versions(feed, "account_id", "changed_at", ["tier", "city"], "op")
    cut = F.timestamp_micros(F.lit(int(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)))
    first = scd2_versions(feed.where(F.col("changed_at") < cut), "account_id", "changed_at", ["tier", "city"], "op")
    merged = scd2_merge(first, feed.where(F.col("changed_at") >= cut), "account_id", "changed_at", ["tier", "city"], "op")
    assert versions(merged) == versions(whole)


def test_neighbours_match_a_plain_window_with_a_hot_key(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows, seen = [], set()
    for _ in range(3000):
        key = 1 if rng.random() < 0.4 else rng.choice([2, 3, 4, None])
        when = base + dt.timedelta(minutes=rng.randrange(60 * 24 * 40))
        if (key, when) in seen:
            continue
        seen.add((key, when))
        rows.append((key, when, rng.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "k bigint, ts timestamp, v string")
    got = neighbors(df, ["k"], "ts", ["v"])
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select(
        "*",
        F.lag("ts").over(w).alias("prev_ts"), F.lag("v").over(w).alias("prev_v"),
        F.lead("ts").over(w).alias("next_ts"), F.lead("v").over(w).alias("next_v"),
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.select(got.columns).collect()), key=repr)


def test_type1_state_merges_in_any_order(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/account_changes.parquet")
    ties = ["op", "tier", "city", "email"]
    whole = scd1_state(feed, "account_id", "changed_at", ties)
    parts = feed.randomSplit([0.3, 0.3, 0.4], seed=3)
    state = scd1_state(parts[2], "account_id", "changed_at", ties)
    for part in (parts[1], parts[0]):
        state = merge_scd1_state(state, scd1_state(part, "account_id", "changed_at", ties), "account_id", ties)
    assert sorted(map(tuple, scd1_current(state).collect())) == sorted(map(tuple, scd1_current(whole).collect()))


def test_type1_delete_and_ties(spark):
    feed = [
        (1, t(2024, 1, 1), "I", "basic", "A", "a@x"),
        (1, t(2024, 1, 2), "D", None, None, None),
        (2, t(2024, 1, 1), "U", "plus", "B", "b@x"),
        (2, t(2024, 1, 1), "U", "pro", "B", "b@x"),
    ]
    state = scd1_state(spark.createDataFrame(feed, FEED_SCHEMA), "account_id", "changed_at", ["op", "tier", "city", "email"])
    assert [(r.account_id, r.tier) for r in scd1_current(state).collect()] == [(2, "pro")]


def test_dimension_loads_in_slices(spark, sf001):
    import uuid

    from strata.model import Layer, TableRef
    from strata.sinks.dimensions import load_scd1, load_scd2
    from strata.workspace import new_dir

    feed = spark.read.parquet(f"{sf001}/account_changes.parquet")
    ns = f"d{uuid.uuid4().hex[:8]}_"
    spark.sql(f"CREATE DATABASE `{ns}crm` LOCATION '{new_dir(spark, 'dim-db')}'")
    dim = TableRef("crm", "accounts", Layer.ODS, None, ns)
    cur = TableRef("crm", "accounts_current", Layer.ODS, None, ns)
    cut = F.timestamp_micros(F.lit(int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)))
    ties = ["op", "tier", "city", "email"]
    for part in (feed.where(F.col("changed_at") < cut), feed.where(F.col("changed_at") >= cut)):
        load_scd2(spark, part, dim, "account_id", "changed_at", ["tier", "city"], "op")
    for part in (feed.where(F.col("changed_at") >= cut), feed.where(F.col("changed_at") < cut)):
        load_scd1(spark, part, cur, "account_id", "changed_at", ties)
    whole = scd2_versions(feed, "account_id", "changed_at", ["tier", "city"], "op")
    assert versions(spark.table(dim.qualified)) == versions(whole)
    want = scd1_current(scd1_state(feed, "account_id", "changed_at", ties))
    got = scd1_current(spark.table(cur.qualified).drop("utc_upload_dttm"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.select(got.columns).collect()), key=repr)


def test_point_in_time_join_matches_brute_force(spark):
    from strata.operators.scd import attach_versions

    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    feed, facts = [], []
    for k in (1, 2, 3):
        n = 60 if k == 1 else 5
        times = sorted({base + dt.timedelta(hours=rng.randrange(24 * 60)) for _ in range(n)})
        for when in times:
            op = "D" if rng.random() < 0.1 else "U"
            feed.append((k, when, op, rng.choice(["a", "b", "c"]), "x", None))
    for i in range(1500):
        k = 1 if rng.random() < 0.6 else rng.choice([2, 3, 4, None])
        when = None if rng.random() < 0.02 else base + dt.timedelta(minutes=rng.randrange(60 * 24 * 62))
        facts.append((i, k, when))
    facts += [(5000 + j, r[0], r[1]) for j, r in enumerate(feed[:20])]  # facts exactly at a change
    versions = scd2_versions(spark.createDataFrame(feed, FEED_SCHEMA), "account_id", "changed_at", ["tier", "city"], "op")
    got = attach_versions(spark.createDataFrame(facts, "id bigint, account_id bigint, ts timestamp"), versions, "account_id", "ts", "account_id", ["tier", "city"])
    vs = [r for r in versions.collect()]
    def lookup(k, when):
        if k is None or when is None:
            return (None, None)
        w = when.astimezone(dt.timezone.utc).replace(tzinfo=None)
        for v in vs:
            if v.account_id == k and v.valid_from <= w and (v.valid_to is None or w < v.valid_to):
                return (v.tier, v.city)
        return (None, None)
    want = sorted(((i, k, lookup(k, w)) for i, k, w in facts), key=repr)
    have = sorted(((r.id, r.account_id, (r.tier, r.city)) for r in got.collect()), key=repr)
    assert have == want
