import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lifelens.operators import feed as feed_ops
from lifelens.streaming import feed_streams as fs


def _split_feed(spark, data_root, folder, parts):
    """Write the feed as several files, in delivery order, to stream them in pieces."""
    feed = spark.read.parquet(os.path.join(data_root, "sf0.001", "line_feed.parquet"))
    ordered = feed.withColumn("_part", F.ntile(parts).over(Window.orderBy("feed_seq")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p:03d}")
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return feed, paths


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _move_into(spark, src, dst):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dst)


def test_ingest_survives_restarts_and_drops_copies(spark, data_root, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    source = os.path.join(scratch_dir, "source")
    feed, parts = _split_feed(spark, data_root, staged, 4)
    landed, checkpoint = (os.path.join(scratch_dir, n) for n in ("landed", "checkpoint"))
    # First run sees half of the files, the restart sees the rest plus a redelivery of the first file.
    for p in parts[:2]:
        _move_into(spark, p, source)
    fs.ingest_feed(spark, source, landed, checkpoint, max_files_per_trigger=1)
    for p in parts[2:] + parts[:1]:
        _move_into(spark, p, source)
    fs.ingest_feed(spark, source, landed, checkpoint, max_files_per_trigger=1)
    got = fs.read_landed(spark, landed)
    expected = feed_ops.valid_records(feed).select(*fs.FEED_COLUMNS)
    assert sorted(map(_key, got.collect())) == sorted(map(_key, expected.collect()))
    rejected = fs.read_quarantine(spark, landed).select("feed_seq").distinct().count()
    assert rejected == feed_ops.rejected_records(feed).count()


@pytest.mark.parametrize("newest_first", [False, True])
def test_daily_sales_match_the_batch_answer_in_any_order(spark, data_root, scratch_dir, newest_first):
    source = os.path.join(scratch_dir, "source")
    feed, parts = _split_feed(spark, data_root, os.path.join(scratch_dir, "staged"), 3)
    out, checkpoint = (os.path.join(scratch_dir, n) for n in ("sales", "checkpoint"))
    # The job stops after each part and starts again; the first part comes twice.
    for p in [*(reversed(parts) if newest_first else parts), parts[0]]:
        _move_into(spark, p, source)
        fs.stream_daily_sales(spark, source, out, checkpoint, max_files_per_trigger=1)
    got = {(r["sale_date"], r["country"]): (round(r["revenue"], 6), r["lines"]) for r in fs.daily_sales_table(spark, out).collect()}
    upserts = feed_ops.valid_records(feed).where(F.col("action") == "upsert")
    expected = upserts.where(fs.on_time("3 days")).groupBy(F.to_date("invoice_date").alias("d"), "country").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"), F.count("*").alias("lines")
    )
    assert got == {(r["d"], r["country"]): (round(r["revenue"], 6), r["lines"]) for r in expected.collect()}
    late = sorted(r["feed_seq"] for r in upserts.where(~fs.on_time("3 days")).collect())
    assert sorted(r["feed_seq"] for r in fs.read_late(spark, out).collect()) == late


def test_jobs_read_a_feed_stored_as_a_folder(spark, data_root, scratch_dir):
    feed = spark.read.parquet(os.path.join(data_root, "sf0.001", "line_feed.parquet"))
    feed.repartition(3).write.parquet(os.path.join(scratch_dir, "line_feed.parquet"))
    landed = fs.run_feed_stream_ingest(spark, scratch_dir)
    assert landed.count() == feed_ops.valid_records(feed).count() > 0
    sales = fs.run_feed_stream_daily_sales(spark, scratch_dir)
    assert sorted(map(_key, sales.collect())) == sorted(map(_key, fs.run_feed_stream_daily_sales(spark, os.path.join(data_root, "sf0.001")).collect()))
