"""Readers for the landed Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.schema import LINE_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def invoice_lines(spark: SparkSession, data_dir: str, sheet: str | None = None) -> DataFrame:
    """The landed invoice lines, optionally of one sheet (a pushed-down filter)."""
    df = read_table(spark, data_dir, "invoice_lines")
    if sheet is not None:
        df = df.where(F.col("sheet") == F.lit(sheet))
    return df


def line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "line_feed")


def workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbooks")


def line_columns(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Project the eight line columns (plus `extra`) in workbook order."""
    return df.select(*(extra or []), *LINE_COLUMNS)
