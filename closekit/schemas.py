"""Declared schemas of the raw inputs and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(20, 2)
MONEY = T.DecimalType(38, 2)
FIGURE = T.DecimalType(38, 6)

GL_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("document_no", T.StringType()),
    T.StructField("posting_date", T.StringType()),
    T.StructField("cost_center", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("amount_vnd", T.StringType()),
    T.StructField("memo", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
])

COA_ACCOUNTS = T.StructType([
    T.StructField("account_name", T.StringType()),
    T.StructField("pnl_group", T.StringType()),
    T.StructField("sub_group", T.StringType()),
    T.StructField("pnl_order", T.IntegerType()),
])

STORE_MASTER = T.StructType([
    T.StructField("store_code", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("open_date", T.DateType()),
])

BUDGET_DRIVERS = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("budget_units", T.LongType()),
    T.StructField("budget_price", AMOUNT),
    T.StructField("budget_revenue", AMOUNT),
])

VOLUME_PRICE = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("units", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("avg_price", T.LongType()),
])

COMMENTARY = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("period", T.StringType()),
    T.StructField("text", T.StringType()),
])

PAYLOAD_DOCS = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("payload", T.StringType()),
])

FACT_PNL = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("cost_center", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("pnl_group", T.StringType()),
    T.StructField("amount", AMOUNT),
    T.StructField("scenario", T.StringType()),
])

MONTH_TOTALS = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("scenario", T.StringType()),
    T.StructField("cost_center", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("pnl_group", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("mark", T.DecimalType(38, 0)),
])

DIM_ACCOUNT = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("pnl_group", T.StringType()),
    T.StructField("sub_group", T.StringType()),
    T.StructField("pnl_order", T.IntegerType()),
    T.StructField("group_order", T.IntegerType()),
])

DIM_COSTCENTER = T.StructType([
    T.StructField("cost_center", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("open_date", T.DateType()),
])

DIM_DATE = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("quarter", T.StringType()),
])

# Budget and volume/price tables are read with these declared schemas; the wide
# budget keeps whatever month columns its source carries.
BUDGET_ID_COLUMNS = ("cost_center", "account_name")
