"""Streaming jobs over several files and restarts."""

from pyspark.sql import functions as F

from strata.operators.scd import scd1_current, scd1_state
from strata.streaming import jobs
from strata.workspace import new_dir

TIES = ["op", "tier", "city", "email"]


def _write_in_pieces(spark, df, folder, pieces):
    for i, part in enumerate(df.randomSplit([1.0] * pieces, seed=11)):
        part.write.parquet(f"{folder}/part{i}")


def test_type1_stream_over_batches_and_restart(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/account_changes.parquet")
    src, state, ck = new_dir(spark, "src"), new_dir(spark, "state"), new_dir(spark, "ck")
    parts = feed.randomSplit([1.0] * 4, seed=5)
    for i, part in enumerate(parts[:3]):
        part.write.parquet(f"{src}/p{i}")
    stream = jobs.file_stream(spark, f"{src}/*", feed.schema, max_files_per_trigger=2)
    jobs.run_to_end(jobs.upsert_scd1_stream(stream, state, ck, "account_id", "changed_at", TIES))
    parts[3].write.parquet(f"{src}/p3")
    stream = jobs.file_stream(spark, f"{src}/*", feed.schema, max_files_per_trigger=2)
    jobs.run_to_end(jobs.upsert_scd1_stream(stream, state, ck, "account_id", "changed_at", TIES))
    got = scd1_current(jobs.read_state(spark, state))
    want = scd1_current(scd1_state(feed, "account_id", "changed_at", TIES))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(got.columns).collect()))


def test_dedupe_stream_keeps_seen_keys_across_restarts(spark, sf001):
    payments = spark.read.parquet(f"{sf001}/payment_records.parquet")
    src, out, ck = new_dir(spark, "src"), new_dir(spark, "out"), new_dir(spark, "ck")
    payments.write.parquet(f"{src}/first")
    keys = ["id", "utc_updated_dttm"]
    jobs.run_to_end(jobs.dedupe_stream(jobs.file_stream(spark, f"{src}/*", payments.schema), keys, out, ck))
    payments.limit(500).write.parquet(f"{src}/resent")
    jobs.run_to_end(jobs.dedupe_stream(jobs.file_stream(spark, f"{src}/*", payments.schema), keys, out, ck))
    result = spark.read.parquet(out)
    assert result.count() == payments.select(keys).distinct().count()


def test_append_stream_stamps_each_batch(spark, sf001):
    payments = spark.read.parquet(f"{sf001}/payment_records.parquet")
    src, out, ck = new_dir(spark, "src"), new_dir(spark, "out"), new_dir(spark, "ck")
    _write_in_pieces(spark, payments, src, 3)
    stream = jobs.file_stream(spark, f"{src}/*", payments.schema, max_files_per_trigger=1)
    jobs.run_to_end(jobs.append_stamped(stream, out, ck, "utc_created_dttm"))
    result = spark.read.parquet(out)
    assert result.count() == payments.count()
    assert result.where(F.col("utc_upload_dttm").isNull()).count() == 0
    assert result.select("utc_upload_dttm").distinct().count() == 3


def test_drop_files_stream_resumes_without_repeating(spark):
    import os

    from strata.workspace import new_dir

    root = new_dir(spark, "drops")
    base = root[len("file:"):] if root.startswith("file:") else root

    def drop(day, lines):
        folder = os.path.join(base, "raw", "shop", f"payments_{day}.json")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")

    # Lines made up for the test.
    drop("2024-03-01", ['{"id": 1, "utc_created_dttm": "2024-03-01T00:00:00Z"}', "{broken"])
    drop("2024-03-02", ['[{"id": 2}, {"id": 3}]'])
    out, bad, ck = new_dir(spark, "raw"), new_dir(spark, "bad"), new_dir(spark, "ck")
    glob = f"{root}/raw/shop/payments_*.json/*"
    jobs.run_to_end(jobs.ingest_drop_files(spark, glob, out, bad, ck, max_files_per_trigger=1))
    drop("2024-03-03", ['{"id": 4, "utc_created_dttm": "2024-03-03 10:00:00"}'])
    jobs.run_to_end(jobs.ingest_drop_files(spark, glob, out, bad, ck, max_files_per_trigger=1))
    ids = sorted(r.id for r in spark.read.parquet(out).collect())
    assert ids == [1, 2, 3, 4]
    assert [r.line for r in spark.read.parquet(bad).collect()] == ["{broken"]


def test_hourly_counts_drop_rows_behind_the_watermark(spark):
    import datetime as dt
    import time

    utc = dt.timezone.utc
    src, out, ck = new_dir(spark, "src"), new_dir(spark, "out"), new_dir(spark, "ck")
    schema = "id bigint, utc_created_dttm timestamp"
    arrivals = [
        [(1, dt.datetime(2024, 3, 1, 10, 5, tzinfo=utc)), (2, dt.datetime(2024, 3, 1, 10, 50, tzinfo=utc))],
        [(3, dt.datetime(2024, 3, 1, 13, 10, tzinfo=utc)), (4, None)],
        [(6, dt.datetime(2024, 3, 1, 16, 0, tzinfo=utc))],
        [(5, dt.datetime(2024, 3, 1, 10, 30, tzinfo=utc))],
    ]
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/batch{i}")
        time.sleep(1.1)
    stream = jobs.file_stream(spark, f"{src}/*", schema, max_files_per_trigger=1)
    jobs.run_to_end(jobs.windowed_counts(stream, "utc_created_dttm", "1 hour", "1 hour", out, ck))
    counts = {r.window_start.hour: r.n_payments for r in jobs.read_window_counts(spark, out).collect()}
    # A batch judges lateness by the watermark its predecessor reached: row 5
    # arrives when that is 12:10, so 10:00-11:00 keeps its two rows.
    assert counts[10] == 2
    assert counts == {10: 2, 13: 1, 16: 1}
