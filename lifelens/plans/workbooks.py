"""Workbook ingestion jobs and the consolidated RFM view over landed and branch lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.plans import rfm as rfm_plan
from lifelens.schema import LINE_COLUMNS, SHEET_2009
from lifelens.sources import workbooks as wb
from lifelens.sources.tables import invoice_lines, workbooks


def run_workbook_ingest(
    spark: SparkSession, data_dir: str, landed_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Every readable workbook file decoded into typed lines, one row per sheet data row.

    With `landed_path` and `quarantine_path` the files are decoded once and
    both tables are written (replacing earlier runs); the landed lines are
    then read back from their table.
    """
    if landed_path is not None and quarantine_path is not None:
        wb.land_workbooks(workbooks(spark, data_dir), landed_path, quarantine_path)
        return spark.read.parquet(landed_path)
    return wb.workbook_lines(workbooks(spark, data_dir))


def run_workbook_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook files that cannot be opened, with the reason."""
    return wb.workbook_rejects(workbooks(spark, data_dir))


def run_rfm_segments_all_branches(spark: SparkSession, data_dir: str, sheet: str = SHEET_2009) -> DataFrame:
    """RFM segments over the landed lines and the branch workbook lines of one sheet."""
    landed = invoice_lines(spark, data_dir, sheet).select(*LINE_COLUMNS)
    branch = run_workbook_ingest(spark, data_dir).where(F.col("sheet") == F.lit(sheet)).select(*LINE_COLUMNS)
    return rfm_plan.rfm(landed.unionByName(branch), rfm_plan.RFM_AS_OF)
