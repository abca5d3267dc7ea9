"""Record shapes shared by every job."""

from pyspark.sql import types as T

# The five fields of a user-behavior event, in wire order.
EVENT_COLUMNS = ("userid", "itemid", "categoryid", "behavior", "timestamp")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("userid", T.LongType()),
        T.StructField("itemid", T.LongType()),
        T.StructField("categoryid", T.LongType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# One entry of a leaderboard; ``count`` and ``windowend`` trade places
# relative to the window-count record on purpose, as on the board topic.
BOARD_ENTRY = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("itemid", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("windowend", T.LongType()),
    ]
)

# A raw record of an event topic as a topic reader returns it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

PAGE_VIEW = "pv"
OTHER_BEHAVIORS = ("fav", "cart", "buy")
