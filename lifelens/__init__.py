"""lifelens: customer analytics on Spark.

Turns retail invoice lines into customer segments and lifetime values:
profiling and cleaning of invoice lines, outlier capping, recency /
frequency / monetary (RFM) segmentation, historical lifetime value, and
purchase and spend forecasts from BG/NBD and Gamma-Gamma models fitted with
distributed aggregations.  Every job is a function from DataFrames to a
DataFrame, so jobs compose with ``DataFrame.transform`` and let Catalyst plan
the work.
"""

from lifelens.schema import LINE_COLUMNS, SHEET_2009, SHEET_2010

__all__ = ["LINE_COLUMNS", "SHEET_2009", "SHEET_2010"]
