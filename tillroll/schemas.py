"""Typed schemas of the stored tables and reports."""

from pyspark.sql import types as T

RAW_COLUMNS = ("invoice_no", "stock_code", "description", "quantity",
               "invoice_date", "unit_price", "customer_id", "country")

INVOICE_LINES = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

RAW_TRANSACTIONS = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
])

CLEANED_TRANSACTIONS = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("line_revenue", T.DecimalType(18, 2)),
])

RFM_SCORES = T.StructType([
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("recency_days", T.IntegerType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("monetary_value", T.DecimalType(18, 2)),
    T.StructField("r_score", T.IntegerType()),
    T.StructField("f_score", T.IntegerType()),
    T.StructField("m_score", T.IntegerType()),
    T.StructField("rfm_total", T.IntegerType()),
    T.StructField("rfm_code", T.StringType()),
    T.StructField("segment", T.StringType()),
])

COHORT_RETENTION = T.StructType([
    T.StructField("cohort_month", T.StringType()),
    T.StructField("cohort_index", T.IntegerType()),
    T.StructField("customer_count", T.LongType()),
    T.StructField("retention_pct", T.DecimalType(5, 2)),
])

# Raw lines as the workbook ingest lands them (prices not yet stored in cents).
LANDED_LINES = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

WORKBOOKS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Table comments used when the stored tables are created in a catalog.
TABLE_COMMENTS = {
    "raw_transactions": "Invoice lines as loaded, one row per line, no key",
    "cleaned_transactions": "Invoice lines that pass the cleaning rules, with line revenue",
    "rfm_scores": "One row per customer: RFM metrics, quartile scores and segment",
    "cohort_retention": "Share of each monthly acquisition cohort buying in later months",
}

TABLE_SCHEMAS = {
    "raw_transactions": RAW_TRANSACTIONS,
    "cleaned_transactions": CLEANED_TRANSACTIONS,
    "rfm_scores": RFM_SCORES,
    "cohort_retention": COHORT_RETENTION,
}
