"""Column names, types and fixed names of the invoice-line data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The two yearly sheets of the shop's workbook export.
SHEET_2009 = "Year 2009-2010"
SHEET_2010 = "Year 2010-2011"

# The eight columns of an invoice line, in workbook order.
LINE_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]

LINE_FIELDS = [
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
]

# Landed line table: a landing id, the eight line columns and the source sheet.
LANDED_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType())] + LINE_FIELDS + [T.StructField("sheet", T.StringType())]
)

# Typed change-feed record, the output of feed validation.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("action", T.StringType()),
        T.StructField("line_id", T.LongType()),
    ]
    + LINE_FIELDS
)

# Raw change feed as delivered: every payload field is text.
RAW_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("action", T.StringType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# Lines decoded from a workbook file.
WORKBOOK_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_number", T.LongType()),
    ]
    + LINE_FIELDS
)

# Customer summary consumed by the BG/NBD and Gamma-Gamma models.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.DoubleType()),
        T.StructField("T", T.DoubleType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
    ]
)
