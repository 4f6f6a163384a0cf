"""Per-hit traffic counters on a stream, with first-seen state kept as a
table across micro-batches.

Each micro-batch, in ``foreachBatch``:

1. rejected messages go to the quarantine table with their reason;
2. accepted hits are appended to the hit store (``dt=<day>/batch=<id>``);
3. the hits are flagged against the first-seen state of everything before
   the batch (the stored history plus all earlier batches) with one
   equi-join, and within the batch by ``seq``;
4. counters go to the traffic sink, the batch's keys to the state table,
   and, when asked, running daily totals to the totals table;
5. every ``compact_every`` batches the state deltas are merged into a
   snapshot that later batches read instead.

Every write replaces the partition ``batch=<id>`` and every read of state
takes only batches below the current one, so a micro-batch re-executed
after a failure reproduces its rows exactly.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clicklens.functions.time import period_start, timestamp_to_ms, utc_date
from clicklens.operators.flags import EVER_KINDS
from clicklens.operators.parse import audit_log_lines, parse_log_lines
from clicklens.operators.seen import SEEN_COLUMNS, build_seen_keys, incremental_flags, merge_seen
from clicklens.plans.sinks import read_if_present, write_batch
from clicklens.schemas import COUNTERS, HIT_COLUMNS, TRAFFIC_COLUMNS
from clicklens.sources.store import batch_path, read_store, write_hits

BASE_BATCH = -1
# The state table is partitioned by kind and period, then by batch.
STATE_PARTITIONS = ("kind", "period_start")
SEEN_SCHEMA = "kind string, key string, period_start bigint, first_sstime bigint, first_seq bigint, hits bigint"


class TrafficStream:
    """Flag a log stream's hits as they arrive.

    ``rule`` is ``first_arrival`` (each key scores once, on its first
    message, unless the history holds it) or ``strict_prior`` (the legacy
    rule: half-day periods, strictly earlier time). ``history`` is the
    stored hit table before the stream starts, or None.

    ``further_sink(counters, batch_id)`` also gets the counters of every
    micro-batch. If it raises, the micro-batch fails and is repeated under the same
    id when the stream starts again, so a sink that replaces what it holds under an
    id neither loses nor doubles counters."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rule: str = "first_arrival",
        period: str = "day",
        zone: str = "UTC",
        history: DataFrame = None,
        quarantine: bool = False,
        totals: bool = False,
        compact_every: int = 20,
        further_sink: Callable[[DataFrame, int], None] = None,
    ):
        self.spark = spark
        self.root = root
        self.rule = rule
        self.period = period
        self.zone = zone
        self.history = history
        self.quarantine = quarantine
        self.totals = totals
        self.traffic_path = f"{root}/traffic"
        self.state_path = f"{root}/seen"
        self.store_path = f"{root}/hit_store"
        self.quarantine_path = f"{root}/quarantine"
        self.totals_path = f"{root}/daily_totals"
        self.snapshot_path = f"{root}/seen_snapshots"
        self.snapshot_marks_path = f"{root}/seen_snapshot_marks"
        self.compact_every = compact_every
        self.further_sink = further_sink

    # -- state ---------------------------------------------------------------

    def _exists(self, path: str) -> bool:
        try:
            self.spark.read.parquet(path).limit(0).collect()
            return True
        except AnalysisException:
            return False

    def prepare(self) -> None:
        """Write the first-seen state of the history as the base batch
        (once; a restart finds it in place)."""
        if self.history is None or self._exists(self.state_path):
            return
        base = build_seen_keys(self.history, self.period, self.zone)
        write_batch(base, self.state_path, BASE_BATCH, partition_by=STATE_PARTITIONS, spread_by=("key",))

    def _latest_snapshot(self, before: int):
        marks = read_if_present(self.spark, self.snapshot_marks_path)
        if marks is None:
            return None
        return marks.where(F.col("upto") < before).agg(F.max("upto")).first()[0]

    def seen_before(self, batch_id: int, periods: list = None) -> DataFrame:
        """First-seen state of the history and of all batches before
        ``batch_id``: the latest compacted snapshot plus the per-batch deltas
        written after it (a key may appear in several). The flagging joins
        only the batch's keys against it, so nothing is merged here. With
        ``periods``, visitor and visit keys are read only for those periods:
        the state is partitioned by kind and period, so the other days are
        never scanned."""
        if not self._exists(self.state_path):
            return self.spark.createDataFrame([], SEEN_SCHEMA)
        upto = self._latest_snapshot(batch_id)
        deltas = self.spark.read.parquet(self.state_path).where(F.col("batch") < batch_id)
        parts = [deltas]
        if upto is not None:
            deltas = deltas.where(F.col("batch") > upto)
            snapshot = self.spark.read.parquet(self.snapshot_path).where(F.col("upto") == upto)
            parts = [deltas, snapshot]
        if periods is not None:
            keep = F.col("kind").isin(*EVER_KINDS) | F.col("period_start").isin(*periods)
            parts = [p.where(keep) for p in parts]
        out = parts[0].select(*SEEN_COLUMNS)
        for p in parts[1:]:
            out = out.unionByName(p.select(*SEEN_COLUMNS))
        return out

    def compact(self, upto: int) -> None:
        """Merge the state of all batches up to ``upto`` into one snapshot
        (a new partition ``upto=<n>``, one row per key); later batches read
        it instead of the deltas it covers. Nothing is deleted, and the
        snapshot only counts once its mark is written."""
        merged = merge_seen(self.spark.createDataFrame([], SEEN_SCHEMA), self.seen_before(upto + 1))
        (
            merged.repartitionByRange(*STATE_PARTITIONS, "key")
            .withColumn("upto", F.lit(upto))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("upto", *STATE_PARTITIONS)
            .parquet(self.snapshot_path)
        )
        mark = self.spark.createDataFrame([(upto, True)], "upto long, complete boolean")
        mark.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("upto").parquet(
            self.snapshot_marks_path
        )

    # -- one micro-batch ---------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        if self.quarantine:
            audited = audit_log_lines(batch, dedup=False)
            rejects = audited.where(F.col("reject_reason").isNotNull()).select(
                "seq", "received_at", "line", "reject_reason",
                utc_date(timestamp_to_ms(F.col("received_at"))).alias("arrival_day"),
            )
            write_batch(rejects, self.quarantine_path, batch_id, partition_by=("arrival_day",), spread_by=("seq",))
        write_hits(parse_log_lines(batch, dedup=False), self.store_path, batch_id=batch_id)
        hits = read_store(spark, batch_path(self.store_path, batch_id)).select(*HIT_COLUMNS)
        # The periods a batch touches: a short list (its days, plus a few
        # from clocks that are off).
        touched = hits.select(period_start(F.col("sstime"), self.period, self.zone).alias("p")).distinct()
        periods = [r["p"] for r in touched.collect() if r["p"] is not None]
        seen = self.seen_before(batch_id, periods)
        counters = incremental_flags(hits, seen, self.rule, self.period, self.zone)
        write_batch(counters, self.traffic_path, batch_id)
        if self.further_sink is not None:
            self.further_sink(spark.read.parquet(batch_path(self.traffic_path, batch_id)).select("date", *COUNTERS), batch_id)
        delta = build_seen_keys(hits, self.period, self.zone)
        write_batch(delta, self.state_path, batch_id, partition_by=STATE_PARTITIONS, spread_by=("key",))
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)
        if self.totals:
            self._update_totals(batch_id)

    def _update_totals(self, batch_id: int) -> None:
        spark = self.spark
        traffic = read_if_present(spark, self.traffic_path)
        if traffic is None:
            return
        written = traffic.where(F.col("batch") == batch_id)
        sums = written.groupBy(utc_date(timestamp_to_ms(F.col("date"))).alias("day")).agg(
            *[F.sum(F.col(c).cast("long")).alias(c) for c in COUNTERS]
        )
        if self._exists(self.totals_path):
            older = spark.read.parquet(self.totals_path).where(F.col("batch") < batch_id)
            last = older.agg(F.max("batch")).first()[0]
            if last is not None:
                prev = older.where(F.col("batch") == last).select("day", *COUNTERS)
                sums = prev.unionByName(sums).groupBy("day").agg(*[F.sum(c).alias(c) for c in COUNTERS])
        write_batch(sums, self.totals_path, batch_id)

    # -- running ---------------------------------------------------------------

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict = None):
        """Start the stream over de-duplicated ``messages``."""
        self.prepare()
        writer = messages.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()

    # -- results ---------------------------------------------------------------

    def traffic(self) -> DataFrame:
        return self.spark.read.parquet(self.traffic_path).select(*TRAFFIC_COLUMNS)

    def daily_totals(self) -> DataFrame:
        t = self.spark.read.parquet(self.totals_path)
        last = t.agg(F.max("batch")).first()[0]
        return t.where(F.col("batch") == last).select("day", *COUNTERS)

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path).select("seq", "received_at", "line", "reject_reason")

    def stored_hits(self) -> DataFrame:
        return self.spark.read.parquet(self.store_path)
