"""Bronze schemas and the closed value domains the marts are checked against."""

from pyspark.sql import types as T

RAW_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
    T.StructField("order_approved_at", T.TimestampNTZType()),
    T.StructField("order_delivered_carrier_date", T.TimestampNTZType()),
    T.StructField("order_delivered_customer_date", T.TimestampNTZType()),
    T.StructField("order_estimated_delivery_date", T.TimestampNTZType()),
])

RAW_PAYMENTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("payment_sequential", T.IntegerType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("payment_installments", T.IntegerType()),
    T.StructField("payment_value", T.DecimalType(12, 2)),
])

RAW_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("customer_zip_code_prefix", T.IntegerType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
])

ORDER_CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RAW_SCHEMAS = {
    "raw_orders": RAW_ORDERS,
    "raw_payments": RAW_PAYMENTS,
    "raw_customers": RAW_CUSTOMERS,
    "order_csv_lines": ORDER_CSV_LINES,
}

# The five order timestamps, in milestone order, then the promised date.
ORDER_TIMESTAMPS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

# Short milestone names used by the sequence reports, in the order they should happen.
MILESTONES = {
    "purchase": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "carrier": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
}

# Accepted order statuses after lower-casing.
ORDER_STATUSES = [
    "delivered", "shipped", "canceled", "invoiced",
    "processing", "created", "approved", "unavailable",
]

# Accepted payment types after 'not_defined' is recoded to 'unknown'.
PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card", "unknown"]

# Payment types that get their own revenue and share columns in the monthly mart.
REVENUE_TYPES = ["credit_card", "boleto", "voucher", "debit_card"]

# The 27 Brazilian state codes accepted in the person dimension.
STATES = [
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
]

# Header of a landed order CSV file: the eight raw_orders columns, each double-quoted.
ORDER_CSV_HEADER = ",".join(f'"{f.name}"' for f in RAW_ORDERS.fields)
