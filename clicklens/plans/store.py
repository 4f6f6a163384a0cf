"""Jobs that write the typed hit store."""

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators.parse import parse_log_lines
from clicklens.schemas import HIT_COLUMNS, STORED_HIT_COLUMNS
from clicklens.sources.store import compact, new_batch_id, read_store, store_location, write_hits
from clicklens.sources.tables import one_per_seq, read_hit_history, read_log_lines
from clicklens.sources.workspace import run_folder


def write_hit_history(spark: SparkSession, tables_dir: str, store_path: str = None, batch_id: str = None) -> DataFrame:
    """Bulk-load the accepted log hits into the store, partitioned by UTC
    day and sorted by time; stored partitions are left as they are.
    Every load adds to the store; one that repeats a ``batch_id`` replaces
    that load. Returns the store after the load: stored hits plus the new ones."""
    path = store_location(spark, store_path or run_folder(spark, "hit_store") + "/hit_store")
    new_hits = parse_log_lines(read_log_lines(spark, tables_dir)).select(*HIT_COLUMNS)
    write_hits(new_hits, path, batch_id=batch_id or new_batch_id())
    stored = one_per_seq(read_hit_history(spark, tables_dir)).select(*STORED_HIT_COLUMNS)
    return stored.unionByName(read_store(spark, path))


def compact_hit_history(spark: SparkSession, tables_dir: str, store_path: str = None) -> DataFrame:
    """Rewrite the stored history without repeated rows, partitioned by day and sorted by
    time, as the new version of the store at ``store_path``; readers go on meanwhile.
    Returns the new version."""
    path = store_path or run_folder(spark, "compact") + "/hit_store"
    compact(read_hit_history(spark, tables_dir), path)
    return read_store(spark, path)
