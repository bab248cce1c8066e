"""Structured Streaming jobs over the change feed.

Both jobs read the feed table, a file or a folder of part files, as a stream
and validate records with the same expressions as the batch jobs.  Spark's
streaming Parquet sink writes the output: every record of a micro-batch lands
once, however often the job stops and restarts.

* `ingest_feed` lands each distinct record once, valid and rejected ones in
  partitions of their own.  Redelivered copies are dropped whenever they
  arrive; the feed_seq values seen are kept in a RocksDB state store on disk.
* `stream_daily_sales` writes every valid upsert with a flag for records that
  came too late.  Copies share their feed_seq and are removed when the sales
  are summed, so the stream keeps no state and any arrival order gives the
  same sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.functions.expressions import MONEY_TYPE, to_money
from lifelens.operators import feed as feed_ops
from lifelens.schema import LINE_COLUMNS, RAW_FEED_SCHEMA
from lifelens.session import default_work_dir

FEED_COLUMNS = ["feed_seq", "received_at", "action", "line_id", *LINE_COLUMNS]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed table, one file or a folder of files, as a file stream."""
    reader = spark.readStream.schema(RAW_FEED_SCHEMA)
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isFile():
        # A file stream reads folders: take the one with the file, and only the file from it.
        reader, source = reader.option("pathGlobFilter", path.getName()), path.getParent().toString()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _land(rows: DataFrame, path: str, partition: str, checkpoint_path: str, available_now: bool):
    """Append a stream to a Parquet table; returns the StreamingQuery (finished when `available_now`)."""
    spark = rows.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    writer = rows.writeStream.partitionBy(partition).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start(path, format="parquet")
    if available_now:
        query.awaitTermination()
    return query


def ingest_feed(
    spark: SparkSession,
    source: str,
    landed_path: str,
    checkpoint_path: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the ingest stream into `landed_path`; returns the StreamingQuery."""
    distinct = read_feed_stream(spark, source, max_files_per_trigger).dropDuplicates(["feed_seq"])
    checked = feed_ops.with_feed_checks(distinct).select(*FEED_COLUMNS, "reason")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return _land(
            checked.withColumn("valid", F.col("reason").isNull()), landed_path, "valid", checkpoint_path, available_now
        )
    finally:
        spark.conf.set(STATE_STORE, before)


def _landed(spark: SparkSession, path: str) -> DataFrame:
    types = feed_ops.with_feed_checks(spark.createDataFrame([], RAW_FEED_SCHEMA)).select(*FEED_COLUMNS, "reason").schema
    return spark.read.schema(types.add("valid", "boolean")).parquet(path)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The valid records landed so far."""
    return _landed(spark, path).where("valid").select(*FEED_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected records landed so far, with the first field that fails."""
    return _landed(spark, path).where("NOT valid").select("feed_seq", "received_at", "reason")


def on_time(lateness: str) -> F.Column:
    """received_at no later than the end of the invoice's calendar day plus `lateness`."""
    day_end = F.to_timestamp_ntz(F.date_add(F.to_date(F.col("invoice_date")), 1).cast("string"))
    return F.col("received_at") <= day_end + F.expr(f"INTERVAL {lateness}")


def stream_daily_sales(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint_path: str,
    *,
    lateness: str = "3 days",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the daily-sales stream into `output_path`; returns the StreamingQuery."""
    checked = feed_ops.with_feed_checks(read_feed_stream(spark, source, max_files_per_trigger))
    sales = checked.where(F.col("reason").isNull() & (F.col("action") == "upsert")).select(
        "feed_seq",
        "received_at",
        "invoice_date",
        "country",
        to_money(F.col("quantity") * F.col("price")).alias("revenue"),
        on_time(lateness).alias("on_time"),
    )
    return _land(sales, output_path, "on_time", checkpoint_path, available_now)


def _sales(spark: SparkSession, path: str) -> DataFrame:
    schema = f"feed_seq bigint, received_at timestamp_ntz, invoice_date timestamp_ntz, country string, revenue {MONEY_TYPE}, on_time boolean"
    return spark.read.schema(schema).parquet(path)


def read_late(spark: SparkSession, path: str) -> DataFrame:
    """The records that came too late, each once."""
    return _sales(spark, path).where("NOT on_time").select("feed_seq", "received_at", "invoice_date").distinct()


def daily_sales_table(spark: SparkSession, path: str) -> DataFrame:
    """The daily sales so far, each delivered record counted once."""
    once = _sales(spark, path).where("on_time").dropDuplicates(["feed_seq"])
    return once.groupBy(F.to_date("invoice_date").alias("sale_date"), "country").agg(
        F.sum("revenue").cast("double").alias("revenue"), F.count("*").alias("lines")
    )


# -- jobs --------------------------------------------------------------------


def run_feed_stream_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the ingest stream over the feed until it has read everything; return the landed table."""
    work = work_dir or default_work_dir(spark, "feed_ingest")
    ingest_feed(spark, f"{data_dir}/line_feed.parquet", f"{work}/landed", f"{work}/checkpoint")
    return read_landed(spark, f"{work}/landed")


def run_feed_stream_daily_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, lateness: str = "3 days"
) -> DataFrame:
    """Run the daily-sales stream over the feed until it has read everything; return the sales table."""
    work = work_dir or default_work_dir(spark, "daily_sales")
    source = f"{data_dir}/line_feed.parquet"
    stream_daily_sales(spark, source, f"{work}/sales", f"{work}/checkpoint", lateness=lateness)
    return daily_sales_table(spark, f"{work}/sales")


# -- the same results as DuckDB SQL over the view line_feed, for tests --


def _daily_sales_sql() -> str:
    from lifelens.plans.feed import LINE_FEED_VALIDATE_SQL

    return f"""
SELECT CAST(invoice_date AS DATE) AS sale_date, country,
       CAST(sum(CAST(quantity * price AS DECIMAL(28,8))) AS DOUBLE) AS revenue, count(*) AS lines
FROM ({LINE_FEED_VALIDATE_SQL})
WHERE action = 'upsert'
  AND received_at <= CAST(CAST(invoice_date AS DATE) + 1 AS TIMESTAMP) + INTERVAL 3 DAY
GROUP BY 1, 2
"""


FEED_STREAM_DAILY_SALES_SQL = _daily_sales_sql()
