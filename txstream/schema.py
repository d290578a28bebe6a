"""Schemas, field names and fixed values of the transaction data model."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The sales topic, its retry topic, and the longest text a transaction column may hold.
SALES_TOPIC = "storefront.sales"
RETRY_TOPIC = "storefront.sales.retry"
MAX_TEXT_LENGTH = 255

# Largest absolute totalAmount accepted: amounts must stay below 10^14.
MAX_ABS_AMOUNT = 1e14

# The twelve wire fields in message order, with their column names and kinds.
# kind: "text" passes unchanged, "date" is an instant, the rest are numbers.
WIRE_FIELDS = [
    ("customerId", "customer_id", "text"),
    ("transactionId", "transaction_id", "text"),
    ("transactionDate", "transaction_date", "date"),
    ("productId", "product_id", "text"),
    ("productName", "product_name", "text"),
    ("productCategory", "product_category", "text"),
    ("productPrice", "product_price", "double"),
    ("productQuantity", "product_quantity", "int"),
    ("productBrand", "product_brand", "text"),
    ("currency", "currency", "text"),
    ("paymentMethod", "payment_method", "text"),
    ("totalAmount", "total_amount", "double"),
]
WIRE_NAMES = [w for w, _, _ in WIRE_FIELDS]
COLUMN_OF = {w: c for w, c, _ in WIRE_FIELDS}
WIRE_OF = {c: w for w, c, _ in WIRE_FIELDS}
REQUIRED_WIRE = ["transactionId", "transactionDate", "productCategory"]

# Column order of the transactions table (relational form of one message).
TX_COLUMNS = [c for _, c, _ in WIRE_FIELDS]
# Column order when the key leads, as in the stored transactions table.
KEYED_TX_COLUMNS = ["transaction_id"] + [c for c in TX_COLUMNS if c != "transaction_id"]
NON_KEY_COLUMNS = [c for c in KEYED_TX_COLUMNS if c != "transaction_id"]

_TYPES = {"text": StringType(), "date": TimestampType(), "double": DoubleType(), "int": IntegerType()}

TRANSACTION_SCHEMA = StructType(
    [StructField(c, _TYPES[k], True) for _, c, k in WIRE_FIELDS]
)
KEYED_TRANSACTION_SCHEMA = StructType(
    [TRANSACTION_SCHEMA[c] for c in KEYED_TX_COLUMNS]
)

# A message as landed from the topic.
MESSAGE_SCHEMA = StructType(
    [
        StructField("topic_name", StringType(), False),
        StructField("topic_partition", IntegerType(), False),
        StructField("msg_offset", LongType(), False),
        StructField("msg_time", TimestampType(), False),
        StructField("msg_key", BinaryType(), True),
        StructField("msg_value", BinaryType(), True),
    ]
)

# Accepted rows of the decoder: message position, then the twelve columns.
DECODED_COLUMNS = ["topic_partition", "msg_offset"] + TX_COLUMNS

REJECT_COLUMNS = ["topic_partition", "msg_offset", "reject_reason", "msg_value"]

# Reasons a message is rejected, in the order they are tested.
REJECT_REASONS = ["malformed", "unknown_field", "missing_required", "bad_value", "too_long"]

SALES_PER_CATEGORY_SCHEMA = StructType(
    [
        StructField("transaction_date", DateType(), False),
        StructField("category", StringType(), False),
        StructField("total_sales", DoubleType(), True),
    ]
)
SALES_PER_DAY_SCHEMA = StructType(
    [StructField("transaction_date", DateType(), False), StructField("total_sales", DoubleType(), True)]
)
SALES_PER_MONTH_SCHEMA = StructType(
    [
        StructField("year", IntegerType(), False),
        StructField("month", IntegerType(), False),
        StructField("total_sales", DoubleType(), True),
    ]
)

# The four sink tables with their primary keys.
SINK_TABLES = {
    "transactions": (KEYED_TRANSACTION_SCHEMA, ["transaction_id"]),
    "sales_per_category": (SALES_PER_CATEGORY_SCHEMA, ["transaction_date", "category"]),
    "sales_per_day": (SALES_PER_DAY_SCHEMA, ["transaction_date"]),
    "sales_per_month": (SALES_PER_MONTH_SCHEMA, ["year", "month"]),
}

DOCUMENT_COLUMNS = ["doc_id", "source_json"]

# The document index: one JSON document per transaction id.
INDEX_SCHEMA = StructType(
    [StructField("doc_id", StringType(), False), StructField("source_json", StringType(), True)]
)
