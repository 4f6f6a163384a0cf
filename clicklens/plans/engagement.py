"""Session engagement jobs: per-session tables, whole-store ratios, the
hourly series, daily engagement and the scheduled five-hour run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import time_between
from clicklens.operators import sessions as SE
from clicklens.operators.cells import cells_to_hits
from clicklens.plans.sinks import read_back, write_batch
from clicklens.schemas import ENGAGEMENT_COLUMNS
from clicklens.sources.tables import read_hit_cells, read_hit_history
from clicklens.sources.workspace import run_folder

SAMPLE_AS_OF_MS = 1771596000000  # 2026-02-20 14:00 UTC
LEGACY_SAMPLE_AS_OF_MS = 1770732000000  # 2026-02-10 14:00 UTC


def _summary(spark, tables_dir) -> DataFrame:
    return SE.session_summary(read_hit_history(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session of the whole store."""
    return _summary(spark, tables_dir)


def session_depths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct page names per session. Copies of a hit add no page name,
    so no de-duplication shuffle is needed."""
    hits = read_hit_history(spark, tables_dir).select("seq", "ssid", "urlname", "sstime")
    return SE.session_stats(hits).select("ssid", "depth")


def session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-to-last hit time per session, in ms. Copies of a hit do not
    change a min or max, so no de-duplication shuffle is needed."""
    hits = read_hit_history(spark, tables_dir)
    return hits.groupBy("ssid").agg(time_between(F.min("sstime"), F.max("sstime")).alias("duration_ms"))


def bounced_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of exactly one hit: all their rows carry one ``seq``."""
    hits = read_hit_history(spark, tables_dir).select("seq", "ssid", "urlname", "sstime")
    return SE.session_stats(hits).where("one_hit").select("ssid")


def session_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct sessions in the store."""
    return read_hit_history(spark, tables_dir).agg(F.count_distinct("ssid").alias("sessions"))


def _store_ratios(spark, tables_dir) -> DataFrame:
    hits = read_hit_history(spark, tables_dir).select("seq", "ssid", "urlname", "sstime")
    return SE.engagement_ratios(SE.session_stats(hits))


def avg_session_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distinct pages per session over the store."""
    return _store_ratios(spark, tables_dir).select("avgdeep")


def avg_session_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean session duration in ms over the store."""
    return _store_ratios(spark, tables_dir).select("avgtime")


def bounce_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of one-hit sessions over the store."""
    return _store_ratios(spark, tables_dir).select("br")


def engagement_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-hour engagement for every whole UTC hour."""
    return SE.engagement_series(read_hit_history(spark, tables_dir))


def daily_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement per UTC day, sessions split at midnight."""
    return SE.daily_engagement(read_hit_history(spark, tables_dir))


def scheduled_engagement_run(
    spark: SparkSession, tables_dir: str, as_of_ms: int = SAMPLE_AS_OF_MS, sink_path: str = None
) -> DataFrame:
    """The scheduled job: engagement over the five hours before
    ``as_of_ms`` (a parameter, never the clock), appended to the
    engagement sink. A run for the same time replaces its row. Returns the appended row, read back."""
    path = sink_path or run_folder(spark, "engagement_sink") + "/engagement"
    row = SE.engagement_at(read_hit_history(spark, tables_dir), as_of_ms)
    write_batch(row, path, as_of_ms)
    return read_back(spark, path, ENGAGEMENT_COLUMNS).where(F.col("stime") == F.timestamp_millis(F.lit(as_of_ms)))


def legacy_engagement_run(
    spark: SparkSession, tables_dir: str, as_of_ms: int = LEGACY_SAMPLE_AS_OF_MS, sink_path: str = None
) -> DataFrame:
    """The scheduled job as the legacy system ran it, over the wide-column
    export: each row key is one hit, and hits without a session id form
    one session together."""
    path = sink_path or run_folder(spark, "legacy_engagement_sink") + "/engagement"
    hits = cells_to_hits(read_hit_cells(spark, tables_dir))
    window = SE.trailing_window(hits, as_of_ms).select("row_key", "ssid", "urlname", "sstime")
    row = SE.engagement_ratios(SE.session_stats(window, hit_id="row_key")).select(
        F.timestamp_millis(F.lit(as_of_ms)).alias("stime"), "sessions", "br", "avgtime", "avgdeep"
    )
    write_batch(row, path, as_of_ms)
    return read_back(spark, path, ENGAGEMENT_COLUMNS).where(F.col("stime") == F.timestamp_millis(F.lit(as_of_ms)))


def export_engagement_jdbc(spark: SparkSession, tables_dir: str, url: str, props: dict = None, table: str = "tongji2") -> DataFrame:
    """Append the hourly engagement series (without its session count) to
    the relational engagement table ``table`` (columns stime, br, avgtime,
    avgdeep) at the JDBC ``url`` and return the table read back."""
    from clicklens.sources.jdbc import read_jdbc, write_engagement_jdbc

    write_engagement_jdbc(SE.engagement_series(read_hit_history(spark, tables_dir)), url, table, props)
    return read_jdbc(spark, url, table, props)
