"""Tables that grow by one partition for each run of a periodic job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lifelens.sources.sinks import write_dated


class DatedTable:
    """A Parquet table with one partition per run date, each written once through Spark's job commit."""

    def __init__(self, spark: SparkSession, path: str, schema: str, date_column: str):
        self.spark, self.path, self.date_column = spark, path.rstrip("/"), date_column
        self.schema = f"{schema}, {date_column} date"

    def read(self) -> DataFrame:
        """All partitions; no rows before the first run."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def dates(self) -> list[dt.date]:
        """The dates written so far, in order."""
        return sorted(row[0] for row in self.read().select(self.date_column).distinct().collect())

    def write(self, rows: DataFrame) -> None:
        """Write the partitions of the dates in `rows`; a stopped attempt leaves nothing visible."""
        write_dated(rows, self.path, self.date_column)
