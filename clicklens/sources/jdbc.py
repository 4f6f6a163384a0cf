"""Relational sinks over JDBC: the per-hit counter table ``tongji`` and
the engagement table ``tongji2``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAFFIC_TABLE = "tongji"
ENGAGEMENT_TABLE = "tongji2"
TRAFFIC_SINK_COLUMNS = ["date", "pv", "uv", "vv", "newip", "newcust"]
ENGAGEMENT_SINK_COLUMNS = ["stime", "br", "avgtime", "avgdeep"]


def _write(df: DataFrame, url: str, table: str, props: dict, batchsize: int) -> None:
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batchsize))
        .options(**(props or {}))
        .mode("append")
        .save()
    )


def write_traffic_jdbc(traffic: DataFrame, url: str, table: str = TRAFFIC_TABLE, props: dict = None, batchsize: int = 10000) -> None:
    """Append ``(date, pv, uv, vv, newip, newcust)`` rows. Rows are sent
    in batches from every partition in parallel; no row is merged."""
    _write(traffic.select(*TRAFFIC_SINK_COLUMNS), url, table, props, batchsize)


def write_engagement_jdbc(engagement: DataFrame, url: str, table: str = ENGAGEMENT_TABLE, props: dict = None, batchsize: int = 10000) -> None:
    """Append ``(stime, br, avgtime, avgdeep)`` rows; ``stime`` is the end
    of the window the row describes."""
    _write(engagement.select(*ENGAGEMENT_SINK_COLUMNS), url, table, props, batchsize)


def read_jdbc(spark: SparkSession, url: str, table: str, props: dict = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    df = reader.options(**(props or {})).load()
    return df.select([F.col(c).alias(c.lower()) for c in df.columns])
