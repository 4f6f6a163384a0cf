"""Carts that a session leaves unpaid, reported once each while the stream runs.

A cart is a session's hit on the cart page. It is abandoned if the session neither
pays nor opens its cart again within ``PATIENCE_MS``.

Spark's session windows find them: a cart hit keeps its window open for that long,
and a payment only joins a window that is open. A window then ends with its last cart
hit, the only one that can be abandoned, and it is if no payment came at or after it.
State holds one row per open window and forgets it when the watermark passes its end.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import HOUR_MS
from clicklens.operators.journeys import CART_PAGE, PAYMENT_PAGE
from clicklens.streaming.source import use_rocksdb_state
from clicklens.streaming.timely import AVAILABLE, TimelyHits

LATENESS_MS = HOUR_MS
PATIENCE_MS = HOUR_MS // 2
REMINDERS = "ssid string, cart_ms long, uvid string"


def abandoned_carts(kept: DataFrame, lateness_ms: int = LATENESS_MS, patience_ms: int = PATIENCE_MS) -> DataFrame:
    """``ssid``, ``cart_ms`` and ``uvid`` of every abandoned cart of a stream of hits
    none of which is later than ``lateness_ms``. Of cart hits at one time, the one of
    smallest ``seq`` names the visitor. Copies of a hit change nothing."""
    cart, paid = F.col("urlname") == CART_PAGE, F.col("urlname") == PAYMENT_PAGE
    # Windows that touch are joined, so a window is a millisecond shorter than the patience and the watermark
    # a millisecond later. Other hits open no window, but they move the watermark.
    hits = kept.withColumn("at", F.timestamp_millis("sstime")).withWatermark("at", f"{lateness_ms + 1} milliseconds")
    stays = F.when(cart, f"{patience_ms - 1} milliseconds").when(paid, "1 millisecond").otherwise("0 seconds")
    last = F.max(F.when(cart, F.struct("sstime", F.bitwise_not("seq").alias("order"), "uvid"))).alias("cart")
    windows = hits.groupBy(F.session_window("at", stays), "ssid").agg(last, F.max(F.when(paid, F.col("sstime"))).alias("paid_ms"))
    left = windows.where("cart is not null and (paid_ms is null or paid_ms < cart.sstime)")
    return left.select("ssid", F.col("cart.sstime").alias("cart_ms"), "cart.uvid")


class CartStream(TimelyHits):
    """Appends abandoned carts to a table of reminders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, LATENESS_MS, ("ssid", "uvid", "urlname", "sstime"))
        self.reminders_path = f"{root}/reminders"

    def remind(self, checkpoint: str, trigger: dict = AVAILABLE):
        """Start to append every cart once it counts as abandoned."""
        use_rocksdb_state(self.spark)
        writer = abandoned_carts(self.kept_hits()).writeStream.format("parquet").option("path", self.reminders_path)
        return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()

    def run(self, messages: DataFrame, checkpoint: str) -> None:
        """Process all that is there, as both queries do side by side when they go on."""
        self.take_hits(messages, f"{checkpoint}/hits").awaitTermination()
        self.remind(f"{checkpoint}/carts").awaitTermination()

    def reminders(self) -> DataFrame:
        return self.spark.read.schema(REMINDERS).parquet(self.reminders_path)
