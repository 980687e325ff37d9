"""Schemas of the order event data, defined once and shared by batch and stream code.

The wire event is what a producer sends on the placed-order topic. Bronze is the wire event
after decoding, with a typed event time and the time bronze stored the row. Silver adds the
parsed order lines and the three validity flags.
"""

from pyspark.sql import types as T

# Fields of a placed-order message as sent; event_time is ISO-8601 text.
WIRE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("item_count", T.IntegerType()),
    T.StructField("order_amount", T.IntegerType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("platform", T.StringType()),
])

# Decoded event columns in table order (event_time typed).
EVENT_COLUMNS = [f.name for f in WIRE_SCHEMA.fields]

BRONZE_SCHEMA = T.StructType(
    [T.StructField(f.name, T.TimestampType() if f.name == "event_time" else f.dataType)
     for f in WIRE_SCHEMA.fields]
    + [T.StructField("ingest_time", T.TimestampType())]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# One order line as silver keeps it; unit_price and unknown fields are dropped.
LINE_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("line_total", T.DoubleType()),
])

SILVER_EXTRA = [
    T.StructField("items_parsed", T.ArrayType(LINE_SCHEMA)),
    T.StructField("check_count", T.IntegerType()),
    T.StructField("has_negative_qty", T.BooleanType()),
    T.StructField("missing_payment_method", T.BooleanType()),
]
SILVER_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + SILVER_EXTRA)

# The item dimension as the SQL layer and the joins see it.
CATALOG_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.IntegerType()),
])

# Raw records of an order topic, shaped like a message-broker record.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# Declared event contracts. Times and money are read as text first and typed afterwards,
# so that the decoder can apply the contract's own rules (UTC 'Z' times, rounded decimals).
ENVELOPE_FIELDS = [
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("ingestion_time", T.StringType()),
    T.StructField("source_system", T.StringType()),
]

PLACED_V2_PRODUCT_TEXT = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.StringType()),
])

PLACED_V2_TEXT = T.StructType(ENVELOPE_FIELDS + [
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("order_channel", T.StringType()),
    T.StructField("total_amount", T.StringType()),
    T.StructField("discount_amount", T.StringType()),
    T.StructField("order_items", T.ArrayType(PLACED_V2_PRODUCT_TEXT)),
])

PROCESSED_TEXT = T.StructType(ENVELOPE_FIELDS + [
    T.StructField("order_id", T.StringType()),
    T.StructField("processing_status", T.StringType()),
    T.StructField("processing_time_seconds", T.IntegerType()),
])

DELIVERED_TEXT = T.StructType(ENVELOPE_FIELDS + [
    T.StructField("order_id", T.StringType()),
    T.StructField("delivery_status", T.StringType()),
    T.StructField("delivery_time_minutes", T.IntegerType()),
])

MONEY = T.DecimalType(10, 2)

CONTRACTS = {
    "placed": PLACED_V2_TEXT,
    "processed": PROCESSED_TEXT,
    "delivered": DELIVERED_TEXT,
}

# Topic names of the order stream.
TOPIC_PLACED = "orders.placed"
TOPIC_PLACED_V2 = "orders.placed.v2"
TOPIC_PROCESSED = "orders.processed"
TOPIC_DELIVERED = "orders.delivered"

# What the status reports read of any placed, processed or delivered message.
STATUS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("event_time", "order_id", "city", "processing_status")])

# Columns of the processed table: the decoded placed event without items, plus the stamp.
PROCESSED_COLUMNS = [c for c in EVENT_COLUMNS if c != "items"] + ["order_processed_time"]
