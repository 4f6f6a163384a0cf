"""Explicit schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

LOG_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

HIT_COLUMNS = ["seq", "url", "urlname", "uvid", "ssid", "sscount", "sstime", "cip"]

HITS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("urlname", T.StringType()),
        T.StructField("uvid", T.StringType()),
        T.StructField("ssid", T.StringType()),
        T.StructField("sscount", T.IntegerType()),
        T.StructField("sstime", T.LongType()),
        T.StructField("cip", T.StringType()),
    ]
)

STORED_HITS = T.StructType(HITS.fields + [T.StructField("dt", T.DateType())])
STORED_HIT_COLUMNS = HIT_COLUMNS + ["dt"]

TOPIC_HITS = T.StructType(
    [*TOPIC_RECORDS.fields[:2], STORED_HITS["seq"], LOG_LINES["received_at"], *STORED_HITS.fields[1:]]
)

CELLS = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)

TRAFFIC_ROWS = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("pv", T.IntegerType()),
        T.StructField("uv", T.IntegerType()),
        T.StructField("vv", T.IntegerType()),
        T.StructField("newip", T.IntegerType()),
        T.StructField("newcust", T.IntegerType()),
    ]
)

#: Hits and counters with the batch that wrote them.
BATCHED_HITS = T.StructType([*STORED_HITS.fields, T.StructField("batch", T.StringType())])
BATCHED_TRAFFIC = T.StructType([STORED_HITS["seq"], *TRAFFIC_ROWS.fields, T.StructField("batch", T.StringType())])

COUNTERS = ["pv", "uv", "vv", "newip", "newcust"]
TRAFFIC_COLUMNS = ["seq", "date"] + COUNTERS

ENGAGEMENT_COLUMNS = ["stime", "sessions", "br", "avgtime", "avgdeep"]
