"""Writers for job results.

Every writer goes through Spark's job commit, so a failed or stopped run
leaves no partial output under the target, and a rerun with ``overwrite``
replaces the previous result instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, *, mode: str = "overwrite") -> None:
    """Write a result as a folder of CSV parts with a header row."""
    df.write.mode(mode).option("header", True).csv(path)


def write_table(df: DataFrame, path: str, *, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a result as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_dated(df: DataFrame, path: str, date_column: str = "report_date") -> None:
    """Write a report into one partition per date, replacing only the dates present in `df`.

    Rerunning a report on the same day replaces that day's rows; earlier days stay.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_column)
        .parquet(path)
    )
