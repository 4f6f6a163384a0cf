"""Load sources one after the other into one store, counting on the way."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.operators.cells import cells_to_hits
from clicklens.operators.flags import KEY_COLS, key_rows
from clicklens.operators.parse import parse_log_lines
from clicklens.operators.seen import incremental_flags
from clicklens.plans.hits import quarantine_rejects
from clicklens.plans.legacy import is_valid, legacy_arrival_order
from clicklens.plans.sinks import write_batch
from clicklens.schemas import COUNTERS, HIT_COLUMNS, STORED_HITS
from clicklens.sources.store import batch_path, read_store, write_hits
from clicklens.sources.tables import one_per_seq, read_hit_cells, read_hit_history, read_log_lines
from clicklens.sources.workspace import run_folder

RUNS = T.StructType([*STORED_HITS.fields, T.StructField("batch", T.IntegerType())])


def load_run(spark: SparkSession, hits: DataFrame, root: str, run: int, hit_id: Column = None) -> None:
    """Append ``hits``, in the order of ``seq``, to the store under ``root`` as run
    number ``run`` and their counters to the traffic sink. A hit is new if neither
    an earlier run nor an earlier hit of its own run has its key. A repeated run
    replaces its rows and does not look at later runs. ``seq`` need only be unique
    within a run; ``hit_id`` names a hit in the sink (by default its ``seq``)."""
    store = f"{root}/hit_store"
    write_hits(hits, store, batch_id=run)
    new = read_store(spark, batch_path(store, run)).select(*HIT_COLUMNS)
    stored = spark.read.schema(RUNS).parquet(store)
    seen = key_rows(stored.where(F.col("batch") < run)).select(*KEY_COLS).distinct()
    counters = incremental_flags(new, seen, "first_arrival")
    if hit_id is None:
        counters = counters.withColumn("hit_id", F.col("seq").cast("string"))
    else:
        counters = counters.join(hits.select("seq", hit_id.alias("hit_id")), "seq")
    write_batch(counters.select("hit_id", "date", *COUNTERS), f"{root}/traffic", run)


def full_history_counters(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Fill one store from the legacy export, the typed store and the logged hits,
    in this order, each flagged against all that was loaded before it. Rejected
    lines and row keys go to quarantine tables. Returns the traffic sink."""
    root = root or run_folder(spark, "full_history")
    legacy = cells_to_hits(read_hit_cells(spark, tables_dir))
    write_batch(legacy.where(~is_valid()), f"{root}/quarantined_row_keys", 1)
    load_run(spark, legacy_arrival_order(legacy.where(is_valid())), root, 1, F.col("row_key"))
    load_run(spark, one_per_seq(read_hit_history(spark, tables_dir)), root, 2)
    quarantine_rejects(spark, tables_dir, f"{root}/quarantined_lines", "3")
    load_run(spark, parse_log_lines(read_log_lines(spark, tables_dir)), root, 3)
    return spark.read.parquet(f"{root}/traffic").select(F.col("batch").cast("int").alias("run"), "hit_id", "date", *COUNTERS)
