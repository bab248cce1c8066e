"""A line table stored as committed snapshots, replaced atomically on every merge.

Layout under the table folder:

    v=<n>-<attempt>/   Parquet files written by one attempt at snapshot n
    _commit_<n>        marker naming the attempt folder of snapshot n

Readers take the highest committed snapshot, so a merge that stops half-way
is invisible.  A rerun writes a fresh attempt folder and commits that one;
nothing already on disk is overwritten or removed.
File-system calls go through Hadoop's FileSystem API, so the folder may be on
any cluster file system.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lifelens.operators import feed as feed_ops


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        root = self._Path(self.path)
        if not self._fs.exists(root):
            return []
        out = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("_commit_"):
                out.append(int(name[len("_commit_"):]))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def _snapshot_path(self, version: int) -> str:
        marker = self._Path(f"{self.path}/_commit_{version}")
        stream = self._fs.open(marker)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            folder = reader.readLine()
        finally:
            stream.close()
        return f"{self.path}/{folder}"

    def read_versioned(self, version: int | None = None) -> DataFrame:
        version = self.current_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed snapshot under {self.path}")
        return self.spark.read.parquet(self._snapshot_path(version))

    def read(self, version: int | None = None) -> DataFrame:
        """The visible lines of a snapshot (the latest committed one by default)."""
        return feed_ops.current_lines(self.read_versioned(version))

    def _commit(self, df: DataFrame, version: int) -> int:
        folder = f"v={version}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
        # The marker is complete before it gets its name, and the renaming fails
        # if another writer committed this version first.
        pending = self._Path(f"{self.path}/.pending-{uuid.uuid4().hex}")
        out = self._fs.create(pending, False)
        try:
            out.write(bytearray(folder.encode("utf-8")))
        finally:
            out.close()
        jvm = self.spark._jvm
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration()
        )
        no_options = self.spark.sparkContext._gateway.new_array(
            getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0
        )
        files.rename(pending, self._Path(f"{self.path}/_commit_{version}"), no_options)
        return version

    def initialize(self, lines: DataFrame) -> int:
        """Land the first snapshot from a line table, unless one is committed already."""
        current = self.current_version()
        if current is not None:
            return current
        return self._commit(feed_ops.with_versions(lines), 0)

    def apply(self, valid_feed: DataFrame) -> int:
        """Merge validated feed records into a new snapshot and commit it; records already applied change nothing."""
        current = self.current_version()
        if current is None:
            raise FileNotFoundError(f"initialize {self.path} before applying a feed")
        if not feed_ops.has_newer(self.read_versioned(current), valid_feed):
            return current
        merged = feed_ops.merge_changes(self.read_versioned(current), valid_feed)
        return self._commit(merged, current + 1)
