"""Field lists and Spark schemas of the shipment log and its companion tables."""

from pyspark.sql import types as T

# The ten fields that describe one party, in log order; "id" comes first.
PARTY_FIELDS = [
    "id", "main_business", "oversea", "industry_lv1", "industry_lv2",
    "industry_lv3", "area_code", "area_desc", "area_city", "coop_month",
]
# The nine attributes compared, in this order, to pick one row per party.
ATTRIBUTES = PARTY_FIELDS[1:]

SRC_FIELDS = ["src_" + f for f in PARTY_FIELDS]
TRG_FIELDS = ["trg_" + f for f in PARTY_FIELDS]
TRANSACTION_FIELDS = ["transc_id", "ship_timestamp", "deliver_timestamp"]
ITEM_FIELDS = ["item_info"]

# Sender (10), transaction (3), receiver (10), item (1): the log's field order.
LOG_FIELDS = SRC_FIELDS + TRANSACTION_FIELDS + TRG_FIELDS + ITEM_FIELDS
LOG_WIDTH = len(LOG_FIELDS)

LOG_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in LOG_FIELDS])

PARTY_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in PARTY_FIELDS])

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
])

COUNT_SHEETS_SCHEMA = T.StructType([
    T.StructField("sheet", T.StringType(), True),
    T.StructField("key", T.StringType(), True),
    T.StructField("count", T.StringType(), True),
])

# The six columns the traffic frequency tables group by.
TRAFFIC_DIMENSIONS = [
    "src_area_city", "src_industry_lv1", "src_industry_lv3",
    "trg_area_city", "trg_industry_lv1", "trg_industry_lv3",
]

SENDER_ROLE = 0
RECEIVER_ROLE = 1
