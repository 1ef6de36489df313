"""Schemas and key column names of the two input logs and the reports."""

from pyspark.sql import types as T

EVENTS = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("advertiser_id", T.IntegerType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
    ]
)

IMPRESSIONS = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("advertiser_id", T.IntegerType()),
        T.StructField("creative_id", T.IntegerType()),
        T.StructField("user_id", T.StringType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

REPORT = T.StructType(
    [
        T.StructField("advertiser_id", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

EVENT_COLUMNS = tuple(f.name for f in EVENTS.fields)
IMPRESSION_COLUMNS = tuple(f.name for f in IMPRESSIONS.fields)

# Deduplication key: repeats are judged per user, advertiser and event type.
KEY = ("user_id", "advertiser_id", "event_type")
# Attribution key: an impression attributes events of the same user and advertiser.
PAIR = ("user_id", "advertiser_id")
# Grouping of both reports.
REPORT_KEY = ("advertiser_id", "event_type")

# Event types the input documentation promises; anything else is unexpected.
KNOWN_EVENT_TYPES = ("click", "visit", "purchase")

DEFAULT_GAP_SECONDS = 60
ONE_DAY_SECONDS = 86400
