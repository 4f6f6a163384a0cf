"""Traffic jobs: per-hit counters under each rule, first-seen state,
incremental and day-by-day flagging with idempotent sinks, and reports."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import DAY_MS, timestamp_to_ms, utc_date
from clicklens.operators import flags as FL
from clicklens.operators import parse as P
from clicklens.operators import reports as R
from clicklens.operators import seen as SN
from clicklens.plans.sinks import read_back, write_batch
from clicklens.schemas import BATCHED_HITS, BATCHED_TRAFFIC, COUNTERS, HIT_COLUMNS, TRAFFIC_COLUMNS
from clicklens.sources.seen_table import SeenTable, first_hits
from clicklens.sources.store import batch_path, new_batch_id, read_store, store_location, write_hits
from clicklens.sources.tables import one_per_seq, read_hit_history, read_log_lines, read_traffic_rows
from clicklens.sources.workspace import checkpoint_root, run_folder

REPORT_ZONE = "America/New_York"


def _history(spark, tables_dir) -> DataFrame:
    return read_hit_history(spark, tables_dir)


def _logged(spark, tables_dir, keep=()) -> DataFrame:
    return P.parse_log_lines(read_log_lines(spark, tables_dir), keep=keep)


def _all_hits(spark, tables_dir) -> DataFrame:
    """Stored hits plus accepted log hits, copies left in: the flag and
    count plans fed with this absorb copies in their own per-key
    aggregations (stored and logged ``seq`` values never overlap), which
    saves a de-duplication shuffle of each input."""
    stored = _history(spark, tables_dir).select(*HIT_COLUMNS)
    logged = P.parse_log_lines(read_log_lines(spark, tables_dir), dedup=False).select(*HIT_COLUMNS)
    return stored.unionByName(logged)


# --- single counters and full records over the store -------------------


def flag_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored hit is one page view."""
    return one_per_seq(_history(spark, tables_dir).select("seq")).select("seq", F.lit(1).cast("int").alias("pv"))


def flag_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First hit of each visitor per UTC day."""
    return FL.flag_only(_history(spark, tables_dir), "uv")


def flag_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First hit of each session per UTC day."""
    return FL.flag_only(_history(spark, tables_dir), "vv")


def flag_new_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First hit ever of each visitor."""
    return FL.flag_only(_history(spark, tables_dir), "newcust")


def flag_new_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First hit ever from each client IP."""
    return FL.flag_only(_history(spark, tables_dir), "newip")


def traffic_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-hit counters, first by event time, daily UTC reset."""
    return FL.traffic_flags(_history(spark, tables_dir), "event_time")


def traffic_flags_first_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-hit counters where the first hit to arrive for a key wins."""
    return FL.traffic_flags(_history(spark, tables_dir), "first_arrival")


def traffic_flags_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-hit counters as the legacy job computed them."""
    return FL.traffic_flags(_history(spark, tables_dir), "strict_prior", period="half_day")


def traffic_flags_legacy_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy counters including its row-key pattern lookups."""
    return FL.traffic_flags_legacy_exact(_history(spark, tables_dir))


def traffic_flags_local_zone(spark: SparkSession, tables_dir: str, zone: str = REPORT_ZONE) -> DataFrame:
    """Per-hit counters of the logged hits with daily resets at local
    midnight of ``zone``."""
    return FL.traffic_flags(_logged(spark, tables_dir), "event_time", period="day", zone=zone)


# --- first-seen state ---------------------------------------------------


def build_seen_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-seen state of the store."""
    return SN.build_seen_keys(_history(spark, tables_dir))


def _arrival_days(hits: DataFrame) -> list:
    """The distinct UTC arrival days of a batch, in order (a short list:
    one entry per day)."""
    days = hits.select(utc_date(timestamp_to_ms(F.col("received_at"))).alias("d")).distinct()
    return [r["d"] for r in days.orderBy("d").collect()]


def update_seen_keys(spark: SparkSession, tables_dir: str, state_path: str = None) -> DataFrame:
    """Fold the logged hits into the store's first-seen state one arrival
    day at a time. The state is a table partitioned by kind and period;
    each day merges its keys into the partitions they fall in and replaces
    just those partitions, so older days are never rewritten. The merged
    partitions are checkpointed before they replace the old ones, which
    also cuts the lineage from day to day."""
    path = state_path or run_folder(spark, "seen_state") + "/state"
    parts = ["kind", "period_start"]
    SN.build_seen_keys(_history(spark, tables_dir)).write.partitionBy(*parts).parquet(path)
    lines = read_log_lines(spark, tables_dir)
    for day in _arrival_days(lines):
        delta = SN.build_seen_keys(P.parse_log_lines(_arrived_on(lines, day)))
        touched = delta.select(*parts).distinct()
        current = spark.read.parquet(path).alias("s").join(
            touched.alias("t"),
            (F.col("s.kind") == F.col("t.kind")) & F.col("s.period_start").eqNullSafe(F.col("t.period_start")),
            "left_semi",
        )
        merged = SN.merge_seen(current, delta).checkpoint()
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(path)
        )
    return spark.read.parquet(path).select(*SN.SEEN_COLUMNS)


# --- batch jobs with sinks ------------------------------------------------


#: Days of a batch up to which only these days of the store are searched for its messages.
SEARCHED_DAYS = 1000


def _drop_stored_elsewhere(spark: SparkSession, store_path: str, batch_id: str) -> None:
    """Remove from a stored batch the messages that another batch holds already. Copies
    of a message have one hit time, so only the batch's own days are searched."""
    mine = read_store(spark, batch_path(store_path, batch_id))
    others = spark.read.schema(BATCHED_HITS).parquet(store_path).where(F.col("batch") != F.lit(str(batch_id)))
    days = [r[0] for r in mine.select("dt").distinct().limit(SEARCHED_DAYS + 1).collect()]
    if len(days) <= SEARCHED_DAYS:
        others = others.where(F.col("dt").isin([d for d in days if d]) | F.col("dt").isNull())
    again = mine.join(others.select("seq"), "seq", "left_semi")
    if not again.isEmpty():
        write_hits(mine.join(others.select("seq"), "seq", "left_anti").checkpoint(), store_path, batch_id=batch_id)


def _take_back(spark: SparkSession, sink_path: str, moved: DataFrame) -> None:
    """Clear the flags that hits of earlier batches lost to a smaller ``seq``.
    ``moved`` holds ``batch``, ``first_seq`` and ``kind``; late messages cause few."""
    moved = moved.where(F.col("batch") != STORED_BEFORE).checkpoint()
    for (batch,) in moved.select("batch").distinct().collect():
        kinds = moved.where(F.col("batch") == F.lit(batch)).groupBy(F.col("first_seq").alias("seq")).agg(F.collect_set("kind").alias("lost"))
        rows = spark.read.parquet(batch_path(sink_path, batch)).join(kinds, "seq", "left")
        kept = [F.when(F.array_contains("lost", k), F.lit(0)).otherwise(F.col(k)).cast("int").alias(k) for k in COUNTERS[1:]]
        write_batch(rows.select("seq", "date", "pv", *kept).checkpoint(), sink_path, batch)


def load_batch(spark: SparkSession, hits: DataFrame, seen: SeenTable, sink_path: str, store_path: str, batch_id: str) -> None:
    """Add ``hits`` to the store and their counters to the traffic sink as one batch.

    Of all hits that any batch has stored, the one of smallest ``seq`` is the first of its
    key, in whatever order the batches run. A message that another batch has stored is left
    out. A batch that runs again replaces its rows, whatever ran since."""
    checkpoint_root(spark)
    write_hits(hits, store_path, batch_id=batch_id)
    _drop_stored_elsewhere(spark, store_path, batch_id)
    # Flag the batch as stored: the log is parsed once and the lineage ends at the store.
    new_hits = read_store(spark, batch_path(store_path, batch_id)).select(*HIT_COLUMNS)
    firsts = seen.look_up(first_hits(new_hits).checkpoint(), batch_id).checkpoint()
    won = firsts.where("first_seq is null or first_seq > seq")
    views = new_hits.where("sstime is not null").select(F.lit("pv").alias("kind"), "seq", "sstime")
    write_batch(FL.per_hit(views.unionByName(won.select("kind", "seq", "sstime"))), sink_path, batch_id)
    _take_back(spark, sink_path, won.where("first_seq is not null").select("batch", "first_seq", "kind"))
    seen.fold(won, batch_id)


#: Batch under which the hits stored before the first batch enter the first-seen table.
STORED_BEFORE = "stored before"


def _seen_table(spark: SparkSession, tables_dir: str, store_path: str) -> SeenTable:
    """The first-seen table beside a store, filled from the stored history at first use."""
    seen = SeenTable(spark, store_path.rstrip("/") + "_seen_keys")
    if not seen.exists():
        seen.fold(first_hits(_history(spark, tables_dir)), STORED_BEFORE)
    return seen


def incremental_traffic_batch(
    spark: SparkSession,
    tables_dir: str,
    sink_path: str = None,
    store_path: str = None,
    batch_id: str = None,
) -> DataFrame:
    """Flag the logged hits in arrival order against the stored history and
    the hits that other batches stored, append the counters to the traffic sink
    and the hits to the hit store. A run that repeats a ``batch_id`` replaces that
    batch. Returns the sink's rows of this batch."""
    batch_id = batch_id or new_batch_id()
    root = run_folder(spark, "incremental_traffic")
    sink_path = sink_path or f"{root}/traffic"
    store_path = store_path or f"{root}/hit_store"
    seen = _seen_table(spark, tables_dir, store_path)
    load_batch(spark, _logged(spark, tables_dir), seen, sink_path, store_location(spark, store_path), batch_id)
    return spark.read.parquet(batch_path(sink_path, batch_id)).select(*TRAFFIC_COLUMNS)


def _arrived_on(lines: DataFrame, day: datetime.date) -> DataFrame:
    """Log lines of one UTC arrival day. The bounds are literals, so they reach the scan."""
    start = (day - datetime.date(1970, 1, 1)).days * DAY_MS
    return lines.where((F.col("received_at") >= F.timestamp_millis(F.lit(start))) & (F.col("received_at") < F.timestamp_millis(F.lit(start + DAY_MS))))


def day_by_day_flag_backfill(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Flag the logged hits one UTC arrival day at a time, each day against the store and
    all earlier days, as one batch per day that is named by its date."""
    root = root or run_folder(spark, "backfill")
    sink_path, store_path = f"{root}/traffic", f"{root}/hit_store"
    seen, lines = _seen_table(spark, tables_dir, store_path), read_log_lines(spark, tables_dir)
    for day in _arrival_days(lines):
        load_batch(spark, P.parse_log_lines(_arrived_on(lines, day)), seen, sink_path, store_path, day.isoformat())
    return spark.read.schema(BATCHED_TRAFFIC).parquet(sink_path).select(*TRAFFIC_COLUMNS)


def rebuild_traffic_counters(spark: SparkSession, tables_dir: str, sink_path: str = None) -> DataFrame:
    """Recompute the counters of all stored and logged hits under the
    daily first-by-event-time rule and overwrite the traffic sink."""
    path = sink_path or run_folder(spark, "traffic_rebuild") + "/traffic"
    FL.traffic_flags(_all_hits(spark, tables_dir), "event_time").write.mode("overwrite").parquet(path)
    return read_back(spark, path, TRAFFIC_COLUMNS)


def export_traffic_jdbc(spark: SparkSession, tables_dir: str, url: str, props: dict = None, table: str = "tongji") -> DataFrame:
    """Append the counter sink's rows to the relational counter table
    ``table`` (columns date, pv, uv, vv, newip, newcust) at the JDBC
    ``url`` and return the table read back."""
    from clicklens.sources.jdbc import read_jdbc, write_traffic_jdbc

    write_traffic_jdbc(read_traffic_rows(spark, tables_dir), url, table, props)
    return read_jdbc(spark, url, table, props)


# --- reports -------------------------------------------------------------


def daily_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter sink totals per UTC day."""
    return R.traffic_report(read_traffic_rows(spark, tables_dir), "day")


def hourly_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter sink totals per UTC hour."""
    return R.traffic_report(read_traffic_rows(spark, tables_dir), "hour")


def daily_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visitors, sessions, IPs and pages per UTC day."""
    return R.daily_distinct_counts(_logged(spark, tables_dir))


def approx_daily_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched distinct visitors, sessions and IPs per UTC day."""
    hits = P.parse_log_lines_no_dedup(read_log_lines(spark, tables_dir))
    return R.approx_daily_distinct_counts(hits)


def approx_hourly_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched distinct sessions per UTC hour of the store."""
    return R.approx_hourly_sessions(_history(spark, tables_dir))


def hourly_traffic_from_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly traffic over stored and logged hits, to watch a day as it runs."""
    return R.hourly_traffic(_all_hits(spark, tables_dir))


def daily_traffic_from_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic over stored and logged hits."""
    return R.daily_traffic(_all_hits(spark, tables_dir))

