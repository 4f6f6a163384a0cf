"""Jobs over the raw click-log messages and the typed hit store: parsing,
auditing, quarantine, scans and feed-health reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import timestamp_to_ms, utc_date, zone_day_start, zone_half_start
from clicklens.operators import parse as P
from clicklens.operators import reports as R
from clicklens.operators.cells import cells_to_hits, hit_row_keys as _hit_row_keys
from clicklens.operators.sessions import trailing_window
from clicklens.plans.sinks import read_back, write_batch
from clicklens.schemas import STORED_HIT_COLUMNS
from clicklens.sources import store as S
from clicklens.sources.store import new_batch_id
from clicklens.sources.tables import (
    one_per_seq,
    read_hit_cells,
    read_hit_history,
    read_log_lines,
)
from clicklens.sources.workspace import run_folder

# Sample parameters of the scheduled reports (UTC epoch ms).
SAMPLE_AS_OF_MS = 1771596000000  # 2026-02-20 14:00
SAMPLE_RANGE = (1771545600000, 1771740000000)  # 2026-02-20 00:00 to 2026-02-22 06:00
SAMPLE_SHARED_IP = "100.64.12.7"
SAMPLE_VISITOR = "07316640092551830004"
SAMPLE_KEY_RANGE = (1770076800000, 1770163200000)  # 2026-02-03
REPORT_ZONE = "America/New_York"


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted log messages as typed hits, one per ``seq``."""
    return P.parse_log_lines(read_log_lines(spark, tables_dir))


def split_session_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session token of every message with enough fields, unpacked."""
    return P.split_session_token(read_log_lines(spark, tables_dir))


def audit_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its first reject reason and id-shape check."""
    return P.audit_log_lines(read_log_lines(spark, tables_dir).select("seq", "line")).select(
        "seq", "line", "reject_reason", "id_shape_ok"
    )


def _rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages, each once. Replays are dropped after the filter, so
    only the text of the few rejects is shuffled."""
    lines = read_log_lines(spark, tables_dir).select("seq", "received_at", "line")
    return one_per_seq(P.audit_log_lines(lines, dedup=False).where(F.col("reject_reason").isNotNull()))


def quarantine_rejects(spark: SparkSession, tables_dir: str, out_path: str = None, batch_id: str = None) -> DataFrame:
    """Route rejected messages with their reason to a quarantine table
    partitioned by UTC arrival day, and return the table. Every run adds its
    rejects; one that repeats a ``batch_id`` replaces those of that run."""
    rejects = _rejects(spark, tables_dir).select(
        "seq", "received_at", "line", "reject_reason",
        utc_date(timestamp_to_ms(F.col("received_at"))).alias("arrival_day"),
    )
    path = out_path or run_folder(spark, "quarantine") + "/quarantine"
    write_batch(rejects, path, batch_id or new_batch_id(), partition_by=("arrival_day",), spread_by=("seq",))
    return read_back(spark, path, ["seq", "received_at", "line", "reject_reason"], rejects.schema)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per UTC arrival day and reason."""
    return R.reject_summary(_rejects(spark, tables_dir))


def period_starts(spark: SparkSession, tables_dir: str, zone: str = REPORT_ZONE) -> DataFrame:
    """Local day and half-day starts of every accepted hit in ``zone``."""
    hits = parse_log_lines(spark, tables_dir)
    t = F.col("sstime")
    return hits.select("seq", "sstime", zone_day_start(t, zone).alias("day_start"), zone_half_start(t, zone).alias("half_start"))


def hit_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time-first row key of every stored hit."""
    return _hit_row_keys(read_hit_history(spark, tables_dir))


def trailing_window_hits(spark: SparkSession, tables_dir: str, as_of_ms: int = SAMPLE_AS_OF_MS) -> DataFrame:
    """Stored hits of the five hours before ``as_of_ms``."""
    return one_per_seq(trailing_window(read_hit_history(spark, tables_dir), as_of_ms)).select(*STORED_HIT_COLUMNS)


def scan_time_range(spark: SparkSession, tables_dir: str, start_ms: int = SAMPLE_RANGE[0], end_ms: int = SAMPLE_RANGE[1]) -> DataFrame:
    """Stored hits with ``start_ms <= sstime < end_ms``."""
    return S.scan_time_range(read_hit_history(spark, tables_dir), start_ms, end_ms).select(*STORED_HIT_COLUMNS)


def scan_by_value(spark: SparkSession, tables_dir: str, column: str = "cip", value: str = SAMPLE_SHARED_IP) -> DataFrame:
    """Stored hits whose ``column`` equals ``value``."""
    return S.scan_by_value(read_hit_history(spark, tables_dir), column, value).select(*STORED_HIT_COLUMNS)


def scan_row_key_pattern(
    spark: SparkSession,
    tables_dir: str,
    visitor: str = SAMPLE_VISITOR,
    start_ms: int = SAMPLE_KEY_RANGE[0],
    end_ms: int = SAMPLE_KEY_RANGE[1],
) -> DataFrame:
    """Legacy hits of one visitor in a time range, selected by a row-key
    pattern as the legacy lookups did."""
    pattern = r"^[0-9]{13}_" + visitor + r"_[0-9]{10}_[0-9]{1,2}\z"
    return S.scan_key_pattern(cells_to_hits(read_hit_cells(spark, tables_dir)), start_ms, end_ms, pattern)


def late_hit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late accepted hits arrive, per UTC arrival day."""
    hits = P.parse_log_lines(read_log_lines(spark, tables_dir), keep=("received_at",))
    return R.late_hit_profile(hits)


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed messages and client double-sends per UTC arrival day."""
    return R.duplicate_delivery_report(read_log_lines(spark, tables_dir).select("seq", "received_at", "line"))


def feed_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which far fewer or far more messages arrived than usual."""
    return R.feed_alerts(read_log_lines(spark, tables_dir).select("seq", "received_at"))
