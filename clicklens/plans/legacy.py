"""Jobs over the legacy wide-column export: decoding, integrity checks,
migration into the typed store and reconciliation of the legacy counters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import timestamp_to_ms, utc_date
from clicklens.operators import cells as C
from clicklens.operators import flags as FL
from clicklens.operators.parse import with_day
from clicklens.schemas import COUNTERS
from clicklens.plans.sinks import read_back, write_batch
from clicklens.sources.store import new_batch_id
from clicklens.sources.tables import read_hit_cells, read_hit_history, read_traffic_rows
from clicklens.sources.workspace import run_folder

MIGRATED_COLUMNS = ["row_key", "url", "urlname", "uvid", "ssid", "sscount", "sstime", "cip", "written_ms", "dt"]


def cells_to_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hit per legacy row key, from its newest cells."""
    return C.cells_to_hits(read_hit_cells(spark, tables_dir))


def hits_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven wide-column cells per stored hit."""
    return C.hits_to_cells(read_hit_history(spark, tables_dir))


def overwritten_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy row keys written by more than one hit."""
    return C.overwritten_row_keys(read_hit_cells(spark, tables_dir))


def incomplete_legacy_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy row keys lacking some of the seven cells."""
    return C.incomplete_rows(read_hit_cells(spark, tables_dir))


def is_valid() -> Column:
    """Whether a decoded hit has a visitor, a session and a valid time."""
    return F.col("uvid").isNotNull() & F.col("ssid").isNotNull() & F.col("sstime").isNotNull()


def migrated_hits(cells: DataFrame) -> DataFrame:
    """Decoded legacy hits that carry a visitor, a session and a valid
    time, with their UTC day."""
    hits = C.cells_to_hits(cells)
    return with_day(hits.where(is_valid())).select(*MIGRATED_COLUMNS)


def migrate_legacy_store(spark: SparkSession, tables_dir: str, store_path: str = None, quarantine_path: str = None, batch_id: str = None) -> DataFrame:
    """Decode the legacy export, write the valid hits to a day-partitioned
    store (``seq`` is the arrival rank by ``(written_ms, row_key)``) and
    quarantine row keys without a visitor, session or valid time. Parts of an
    export may be migrated one after the other; a run that repeats a
    ``batch_id`` replaces that part."""
    root = run_folder(spark, "migrate_legacy")
    store_path = store_path or f"{root}/hit_store"
    quarantine_path = quarantine_path or f"{root}/quarantine"
    hits = C.cells_to_hits(read_hit_cells(spark, tables_dir))
    batch_id = batch_id or new_batch_id()
    write_batch(hits.where(~is_valid()), quarantine_path, batch_id)
    valid = with_day(legacy_arrival_order(hits.where(is_valid())))
    write_batch(valid, store_path, batch_id, partition_by=("dt",), spread_by=("sstime",))
    return read_back(spark, store_path, MIGRATED_COLUMNS, valid.schema)


def legacy_arrival_order(hits: DataFrame) -> DataFrame:
    """Give decoded legacy hits a ``seq`` that increases with
    ``(written_ms, row_key)``, the order the legacy job saw them in. A
    range-partitioned sort spreads the work over all tasks (no single-task
    ranking window) and ``monotonically_increasing_id`` numbers the sorted
    partitions in order. Only the order of ``seq`` matters to the flags, so
    the numbers need not be dense. The result is checkpointed so that every
    branch of a later plan sees the same numbers."""
    ranked = hits.orderBy("written_ms", "row_key").withColumn("seq", F.monotonically_increasing_id())
    return ranked.checkpoint()


def reconcile_legacy_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and counter: the legacy sink's sum, the sum recomputed
    from the legacy export with the legacy rule (half-day resets, strictly
    earlier time, arrival order) and their difference."""
    cells = read_hit_cells(spark, tables_dir)
    hits = legacy_arrival_order(migrated_hits(cells))
    calc = FL.traffic_flags(hits, "strict_prior", period="half_day")
    calc_day = calc.groupBy(utc_date(timestamp_to_ms(F.col("date"))).alias("day")).agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNTERS]
    )
    sink = read_traffic_rows(spark, tables_dir)
    sink_day = sink.groupBy(utc_date(timestamp_to_ms(F.col("date"))).alias("day")).agg(
        *[F.sum(F.col(c).cast("long")).alias(c) for c in COUNTERS]
    )

    def long_form(df: DataFrame, name: str) -> DataFrame:
        return df.select("day", F.inline(F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias(name)) for c in COUNTERS])))

    both = long_form(sink_day, "sink").join(long_form(calc_day, "calc"), ["day", "counter"], "full_outer")
    return both.select(
        "day",
        "counter",
        F.coalesce("sink", F.lit(0)).alias("sink"),
        F.coalesce("calc", F.lit(0)).alias("calc"),
        (F.coalesce("sink", F.lit(0)) - F.coalesce("calc", F.lit(0))).alias("diff"),
    )
