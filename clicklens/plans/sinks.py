"""Parquet sinks used by the jobs, idempotent per batch."""

from pyspark.sql import DataFrame, SparkSession

from clicklens.sources.store import batch_path


def write_batch(df: DataFrame, path: str, batch_id, partition_by: tuple = (), spread_by: tuple = ()) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``. The rows
    go to the folder ``batch=<id>``, partitioned by ``partition_by``, and
    replace it as a whole, so a rerun of a batch leaves none of its old rows,
    and other batches stay as they are.

    With ``partition_by``, rows are first range-partitioned on the
    partition columns and ``spread_by``: each task then writes few
    partition folders (no swarm of tiny files), and a large partition is
    still split over many tasks."""
    if partition_by:
        df = df.repartitionByRange(*partition_by, *spread_by).sortWithinPartitions(*partition_by, *spread_by)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(batch_path(path, batch_id))


def append(df: DataFrame, path: str, partition_by: tuple = ()) -> None:
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def read_back(spark: SparkSession, path: str, columns: list, schema=None) -> DataFrame:
    """The table at ``path``. With its ``schema`` a table without rows reads as
    empty; without, Spark needs a file to learn it from."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).select(*columns)


def read_if_present(spark: SparkSession, path: str):
    """The table at ``path``, or None when nothing has been written there
    yet (a first batch without rows writes no partition)."""
    from pyspark.sql.utils import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
