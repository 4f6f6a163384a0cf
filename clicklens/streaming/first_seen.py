"""Per-hit traffic counters on a stream, first arrival wins, with the keys seen so far
in Spark's own state store.

Every hit is stacked into its ``(kind, key, period_start)`` rows and one row for itself.
One streaming aggregation keeps, per key, when it first arrived and with which hit.
``arrival`` is the time of the micro-batch, which Spark records with the batch: a batch
that is run again after a failure gets the same one. A key is new in a micro-batch if its
first arrival is also its latest. So

* a micro-batch touches only the state of the keys it carries, on the executors' disks,
  however long the stream has run, and no earlier data is read or listed;
* a message delivered again has all its keys in the state already and counts nowhere,
  so that no further de-duplication is needed;
* a hot visitor or IP is reduced to one row per task before the shuffle.

Stored history enters the state with the first micro-batch, at arrival zero, and is never
new. ``seq`` must grow from one micro-batch to the next, as in a log read in order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import timestamp_to_ms, utc_date
from clicklens.operators.flags import KEY_COLS, key_rows, per_hit
from clicklens.operators.parse import parse_log_lines
from clicklens.plans.sinks import write_batch
from clicklens.schemas import COUNTERS, TRAFFIC_COLUMNS
from clicklens.streaming.source import use_rocksdb_state

TOTALS = "day date, pv long, uv long, vv long, newip long, newcust long"
TRAFFIC = "seq long, date timestamp, pv int, uv int, vv int, newip int, newcust int"
_KEYED = ("seq", "uvid", "ssid", "cip", "sstime")
#: Arrival of what was stored before the stream began.
_BEFORE = "1970-01-01 00:00:00"


def new_keys(messages: DataFrame, history: DataFrame = None, period: str = "day", zone: str = "UTC") -> DataFrame:
    """Streaming ``(kind, key, period_start, first, last)``: every key that a micro-batch
    carries, with its first arrival (``arrival``, ``seq``, ``sstime``) and its latest.

    ``messages`` are log lines, repeated ones included, and ``history`` stored hits; both
    are streams, and all of the history must be there when the stream first starts."""
    hits = parse_log_lines(messages, dedup=False).select(*_KEYED)
    rows = key_rows(hits, period, zone, with_hits=True).withColumn("arrival", F.current_timestamp())
    if history is not None:
        known = key_rows(history.select(*_KEYED), period, zone).withColumn("arrival", F.lit(_BEFORE).cast("timestamp"))
        rows = known.unionByName(rows)
    return rows.groupBy(*KEY_COLS).agg(F.min(F.struct("arrival", "seq", "sstime")).alias("first"), F.max("arrival").alias("last"))


class FirstSeenStream:
    """Writes the counters of every hit once, under ``root``, and with ``totals`` also
    their sums per UTC day."""

    def __init__(self, spark: SparkSession, root: str, period: str = "day", zone: str = "UTC", totals: bool = False):
        self.spark, self.period, self.zone, self.totals = spark, period, zone, totals
        self.traffic_path, self.totals_path = f"{root}/traffic", f"{root}/daily_totals"

    def _write(self, keys: DataFrame, batch_id: int) -> None:
        new = keys.where((F.col("first.arrival") == F.col("last")) & (F.col("last") > F.lit(_BEFORE).cast("timestamp")))
        counters = per_hit(new.select("kind", "first.seq", "first.sstime"))
        if self.totals:
            counters = counters.persist()
        write_batch(counters, self.traffic_path, batch_id)
        if self.totals:
            # A row per day and batch; reading adds them up.
            day = utc_date(timestamp_to_ms(F.col("date"))).alias("day")
            sums = counters.groupBy(day).agg(*[F.sum(F.col(c).cast("long")).alias(c) for c in COUNTERS])
            write_batch(sums, self.totals_path, batch_id)
            counters.unpersist()

    def start(self, messages: DataFrame, checkpoint: str, history: DataFrame = None, trigger: dict = None):
        use_rocksdb_state(self.spark)
        writer = new_keys(messages, history, self.period, self.zone).writeStream.outputMode("update").foreachBatch(self._write)
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()

    def traffic(self) -> DataFrame:
        return self.spark.read.schema(TRAFFIC).parquet(self.traffic_path).select(*TRAFFIC_COLUMNS)

    def daily_totals(self) -> DataFrame:
        parts = self.spark.read.schema(TOTALS).parquet(self.totals_path)
        return parts.groupBy("day").agg(*[F.sum(c).alias(c) for c in COUNTERS])
