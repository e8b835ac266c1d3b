"""Column names and table schemas of the bronze and silver layers."""

from pyspark.sql import types as T

# The nine text columns of a raw event export, in export order.
RAW_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
    + [T.StructField("ingestion_date", T.TimestampType(), True)]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", T.DecimalType(10, 2), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("user_session", T.StringType(), True),
        T.StructField("ingestion_date", T.TimestampType(), True),
        T.StructField("event_date", T.DateType(), True),
    ]
)

SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

# Event types the marts recognise; matching is exact (case and spaces matter).
VIEW = "view"
CART = "cart"
PURCHASE = "purchase"
RECOGNISED_EVENT_TYPES = (VIEW, CART, PURCHASE)
