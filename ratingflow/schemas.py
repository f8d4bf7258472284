"""Schemas shared by the sources, operators and jobs."""

from pyspark.sql import types as T

# Fields of one rating event inside a topic record's JSON payload.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# A record as delivered by the message topic (the Kafka source's columns).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The historical ratings export: four text columns, as written to CSV.
RATING_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# Typed ratings.
RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# Decoded, validated interaction events.
INTERACTION_COLUMNS = [
    "partition",
    "offset",
    "user_id",
    "item_id",
    "rating",
    "payload_time",
    "event_time",
    "arrival",
]
INTERACTION_SCHEMA = (
    "partition int, offset bigint, user_id int, item_id int, rating float, payload_time string, "
    "event_time timestamp, arrival timestamp"
)

# Window bounds as written by Spark's JSON sink.
_WINDOW = T.StructType([T.StructField("start", T.StringType()), T.StructField("end", T.StringType())])

# One line of the item-window (trending) JSON output.
ITEM_WINDOW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("window", _WINDOW),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("interaction_count", T.LongType()),
        T.StructField("trending_score", T.DoubleType()),
    ]
)

# One line of the user-window (activity) JSON output.
USER_WINDOW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("window", _WINDOW),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("interactions_count", T.LongType()),
        T.StructField("avg_rating", T.DoubleType()),
    ]
)

# One line of the alert log.
ALERT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

# Factor model rows: one vector per user or item id.
FACTORS_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType()), T.StructField("features", T.ArrayType(T.FloatType()))]
)
