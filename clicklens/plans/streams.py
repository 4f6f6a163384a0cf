"""Streaming jobs run over the log table as a stream: each starts the
stream, lets it process everything available, and returns its sink.

In production the same functions in :mod:`clicklens.streaming` run over a
topic or a landing folder with a processing-time trigger and never stop.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clicklens.plans.sinks import write_batch
from clicklens.schemas import COUNTERS, STORED_HIT_COLUMNS, STORED_HITS, TOPIC_HITS, TOPIC_RECORDS
from clicklens.sources.tables import one_per_seq, read_hit_history, table_path
from clicklens.sources.workspace import run_folder
from clicklens.streaming import landing
from clicklens.streaming.carts import CartStream
from clicklens.streaming.engagement import EngagementStream
from clicklens.streaming.first_seen import FirstSeenStream
from clicklens.streaming.source import one_per_message, read_log_stream, topic_messages
from clicklens.streaming.traffic import TrafficStream

# The legacy streaming job ran a micro-batch every three seconds.
LEGACY_TRIGGER = {"processingTime": "3 seconds"}


def _messages(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = None) -> DataFrame:
    stream = read_log_stream(spark, table_path(tables_dir, "log_lines"), max_files_per_trigger)
    return one_per_message(stream)


def _finish(query) -> None:
    """Wait until a started stream has processed all available input."""
    query.processAllAvailable()
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def land_raw_logs(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Land every message once in a raw table partitioned by arrival day."""
    root = root or run_folder(spark, "land_raw_logs")
    _finish(landing.land_raw_logs(_messages(spark, tables_dir), f"{root}/raw", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/raw").select("seq", "received_at", "line", "arrival_day")


def stream_hit_store(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Stream accepted hits into a day-partitioned store; returns the
    stored history plus the streamed hits."""
    root = root or run_folder(spark, "stream_hit_store")
    _finish(landing.stream_hits_to_store(_messages(spark, tables_dir), f"{root}/hit_store", f"{root}/checkpoint"))
    stored = one_per_seq(read_hit_history(spark, tables_dir)).select(*STORED_HIT_COLUMNS)
    return stored.unionByName(spark.read.parquet(f"{root}/hit_store").select(*STORED_HIT_COLUMNS))


def stream_reject_counts(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Running counts of rejected messages per arrival day and reason."""
    root = root or run_folder(spark, "stream_reject_counts")
    _finish(landing.running_reject_counts(_messages(spark, tables_dir), f"{root}/counts", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/counts")


def _raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log stream with its repeated messages."""
    return read_log_stream(spark, table_path(tables_dir, "log_lines"))


def stream_traffic_flags(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Per-hit counters on the stream, first arrival wins, daily UTC
    reset, flagged against the stored history."""
    root = root or run_folder(spark, "stream_traffic_flags")
    job = FirstSeenStream(spark, root)
    history = read_log_stream(spark, table_path(tables_dir, "hit_history"), schema=STORED_HITS)
    _finish(job.start(_raw_messages(spark, tables_dir), f"{root}/checkpoint", history))
    return job.traffic()


def stream_traffic_counters(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """The legacy streaming job on Spark: parse and quarantine messages,
    flag hits against the stored history with the legacy rule (half-day
    UTC periods, strictly earlier time), write counters and hits, one
    micro-batch every three seconds."""
    root = root or run_folder(spark, "stream_traffic_counters")
    job = TrafficStream(
        spark, root, "strict_prior", "half_day", history=read_hit_history(spark, tables_dir), quarantine=True
    )
    _finish(job.start(_messages(spark, tables_dir), f"{root}/checkpoint", trigger=LEGACY_TRIGGER))
    return job.traffic()


def stream_daily_traffic_totals(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Running daily totals from the log stream alone."""
    root = root or run_folder(spark, "stream_daily_totals")
    job = FirstSeenStream(spark, root, totals=True)
    _finish(job.start(_raw_messages(spark, tables_dir), f"{root}/checkpoint"))
    return job.daily_totals()


def stream_engagement(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Five-hour engagement per hourly window on hit time, each window
    emitted once after a two-day lateness bound passes it."""
    root = root or run_folder(spark, "stream_engagement")
    job = EngagementStream(spark, root)
    job.run(_messages(spark, tables_dir), f"{root}/checkpoint")
    return job.engagement()


def stream_abandoned_carts(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Carts that their session leaves unpaid for half an hour, each reported once,
    so that the shop can remind the visitor."""
    root = root or run_folder(spark, "stream_abandoned_carts")
    job = CartStream(spark, root)
    job.run(_messages(spark, tables_dir), f"{root}/checkpoint")
    return job.reminders()


def stream_topic_hits(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Hits of a topic of several partitions, each message once and under an id
    that is unique across partitions; rejected messages are quarantined."""
    root = root or run_folder(spark, "stream_topic_hits")
    records = read_log_stream(spark, table_path(tables_dir, "topic_records"), schema=TOPIC_RECORDS)
    messages = one_per_message(topic_messages(records))
    _finish(landing.topic_hits_to_store(messages, f"{root}/hit_store", f"{root}/quarantine", f"{root}/checkpoint"))
    return spark.read.schema(TOPIC_HITS).parquet(f"{root}/hit_store").select(*TOPIC_HITS.names)


def stream_counters_to_caller_sink(
    spark: SparkSession, tables_dir: str, root: str = None, sink: Callable[[DataFrame, int], None] = None
) -> DataFrame | None:
    """The counters of :func:`stream_traffic_counters`, handed on to ``sink`` as
    ``(counters, batch_id)``. Without one they go to a Parquet table that replaces
    what it holds under a batch id, which is returned."""
    root = root or run_folder(spark, "stream_counters_to_caller_sink")
    path = f"{root}/further_sink"
    job = TrafficStream(
        spark, root, "strict_prior", "half_day", history=read_hit_history(spark, tables_dir),
        quarantine=True, further_sink=sink or (lambda counters, batch_id: write_batch(counters, path, batch_id)),
    )
    _finish(job.start(_messages(spark, tables_dir), f"{root}/checkpoint"))
    return None if sink else spark.read.parquet(path).select("date", *COUNTERS)
