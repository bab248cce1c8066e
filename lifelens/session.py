"""Session helpers: checkpoint location, materialisation and checked broadcasts."""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 500_000


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    return None


def default_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's tables and progress under the cluster's shared checkpoint folder."""
    root = checkpoint_dir(spark)
    if root is None:
        raise ValueError("set spark.checkpoint.dir to a shared folder, or name a folder for the job's tables")
    return f"{root.rstrip('/')}/lifelens_jobs/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, *, reliable: bool = True) -> DataFrame:
    """Keep a table that several jobs will read.

    With `reliable` and a checkpoint folder, the table is written there and
    its lineage cut, so a lost executor costs no recomputation of the whole
    plan.  Otherwise it is persisted to memory and disk; use that for small
    tables whose own lineage is short (for example one projection of a
    checkpointed table), where rebuilding a lost block is cheap.
    """
    spark = df.sparkSession
    if reliable and checkpoint_dir(spark) is not None:
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def release(df: DataFrame) -> None:
    """Drop the cached blocks of a table made by `materialize`."""
    if df.storageLevel != StorageLevel(False, False, False, False, 1):
        df.unpersist()


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """Broadcast `df` only after counting it; larger sides are left to a shuffle join."""
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False


def dealt(df: DataFrame, rows_each: int, *keys: str) -> DataFrame:
    """`df` dealt by `keys` to partitions of about `rows_each` rows, so that a task needs no more memory on a larger table."""
    return df.repartition(max(1, math.ceil(df.count() / rows_each)), *keys)


def run_concurrently(*tasks):
    """Run independent driver-side steps (each submitting its own Spark jobs) in parallel threads.

    Spark schedules jobs from several threads side by side, so chains of
    small jobs (order statistics, optimiser iterations) overlap instead of
    queueing.  Returns the results in order; the first error is raised.
    """
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
