"""Five-hour engagement per whole UTC hour on a stream, each window
emitted once, after a lateness bound has passed it.

Two queries share the work:

1. *Take hits in time*, as :mod:`clicklens.streaming.timely` does.
2. *Close windows.* With ``M`` the newest kept hit time, Spark's watermark is
   ``M - lateness``, and a kept hit is never older. Three chained window
   aggregations (per page of a session, per session, per window) emit a window
   once the watermark passes its end, and forget its hits.

No measure changes with copies of a hit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.functions.time import HOUR_MS
from clicklens.operators.sessions import WINDOW_MS, engagement_ratios, extremes, sessions_of_pages
from clicklens.schemas import ENGAGEMENT_COLUMNS
from clicklens.streaming.source import use_rocksdb_state
from clicklens.streaming.timely import AVAILABLE, TimelyHits

DEFAULT_LATENESS_MS = 48 * HOUR_MS
#: Tasks that copy hits into their windows. Each holds the pages of its windows in memory.
SPREAD = 128
ENGAGEMENT = "stime timestamp, sessions long, br double, avgtime double, avgdeep double"


def closed_windows(kept: DataFrame, lateness_ms: int = DEFAULT_LATENESS_MS) -> DataFrame:
    """Engagement of every five-hour window that ends on a whole hour, from a
    stream of hits none of which is later than ``lateness_ms``."""
    # A file's hits are few bytes but become five times as many rows, so files alone give too few tasks.
    spread = kept.repartition(SPREAD, "ssid", "urlname")
    hits = spread.withColumn("at", F.timestamp_millis("sstime")).withWatermark("at", f"{lateness_ms} milliseconds")
    window = F.window("at", f"{WINDOW_MS} milliseconds", f"{HOUR_MS} milliseconds").alias("window")
    pages = hits.groupBy(window, "ssid", "urlname").agg(*extremes("seq", "seq", "sstime", "sstime"))
    return engagement_ratios(sessions_of_pages(pages, "window"), by=("window",)).select(F.col("window.end").alias("stime"), *ENGAGEMENT_COLUMNS[1:])


class EngagementStream(TimelyHits):
    def __init__(self, spark: SparkSession, root: str, lateness_ms: int = DEFAULT_LATENESS_MS):
        super().__init__(spark, root, lateness_ms, ("ssid", "urlname", "sstime"))
        self.sink_path = f"{root}/engagement"

    def close_windows(self, checkpoint: str, trigger: dict = AVAILABLE) -> StreamingQuery:
        """Start to append every closed window to the engagement sink."""
        use_rocksdb_state(self.spark)
        windows = closed_windows(self.kept_hits(), self.lateness_ms)
        writer = windows.writeStream.format("parquet").option("path", self.sink_path).option("checkpointLocation", checkpoint)
        return writer.trigger(**trigger).start()

    def run(self, messages: DataFrame, checkpoint: str) -> None:
        """Process all that is there, as both queries do side by side when they go on."""
        self.take_hits(messages, f"{checkpoint}/hits").awaitTermination()
        self.close_windows(f"{checkpoint}/windows").awaitTermination()

    def engagement(self) -> DataFrame:
        return self.spark.read.schema(ENGAGEMENT).parquet(self.sink_path)
