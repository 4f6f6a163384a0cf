"""Delete every trace of given visitors."""

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.sources.store import store_location, switch_store
from clicklens.sources.tables import read_table
from clicklens.sources.workspace import run_folder

TABLES = ("log_lines", "topic_records", "hit_history", "hit_cells")


#: Visitors to erase if none are named.
REQUESTED = ("07316640092551830004", "10000006573443432747")


def _holds(text: Column, ids: Column) -> Column:
    """Whether a field of a log line is one of ``ids``."""
    return F.coalesce(F.arrays_overlap(F.split(text, r"\|", -1), ids), F.lit(False))


def _is(value: Column, ids: Column) -> Column:
    return F.coalesce(F.array_contains(ids, value), F.lit(False))


def _traces(table: DataFrame, name: str, visitors: Collection[str]) -> DataFrame:
    """``table`` with ``erase``: whether a row tells of one of ``visitors``."""
    ids = F.array(*map(F.lit, visitors)).cast("array<string>")
    if name == "log_lines":
        trace = _is(F.col("msg_key"), ids) | _holds(F.col("line"), ids)
    elif name == "topic_records":
        trace = _is(F.col("key").cast("string"), ids) | _holds(F.col("value").cast("string"), ids)
    elif name == "hit_history":
        trace = _is(F.col("uvid"), ids)
    else:
        named = F.exists(ids, lambda i: F.col("row_key").contains(F.concat(F.lit("_"), i, F.lit("_"))))
        owned = table.where((F.col("qualifier") == "uvId") & F.array_contains(ids, F.col("value"))).select("row_key").distinct()
        table = table.join(owned.withColumn("owned", F.lit(True)), "row_key", "left").select(*table.columns, "owned")
        return table.withColumn("erase", F.coalesce(named, F.lit(False)) | F.coalesce("owned", F.lit(False))).drop("owned")
    return table.withColumn("erase", trace)


def erase_visitors(spark: SparkSession, tables_dir: str, visitors: Collection[str] = REQUESTED, root: str = None) -> DataFrame:
    """Write the raw logs, topic records, typed store and legacy export anew without the
    rows that tell of ``visitors``, malformed ones included. The new tables become the
    current version under ``root`` together, once all are complete; see
    :func:`clicklens.sources.store.store_location`. Returns the rows erased from and kept in each table."""
    root, version = root or run_folder(spark, "erase_visitors"), uuid.uuid4().hex
    counts = []
    for name in TABLES:
        table = read_table(spark, tables_dir, name)
        path = f"{root}/_versions/{version}/{name}.parquet"
        _traces(table, name, visitors).where("not erase").drop("erase").write.parquet(path)
        counts.append((name, table.count(), spark.read.schema(table.schema).parquet(path).count()))
    switch_store(spark, root, version)
    return spark.createDataFrame([(n, every - kept, kept) for n, every, kept in counts], "table_name string, erased long, kept long")
