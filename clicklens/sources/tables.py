"""Readers of the tables a deployment keeps as Parquet under one folder.

Each table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder).
Readers never collect: they return lazy DataFrames, so Catalyst prunes
columns and pushes filters into the scan.
"""

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic messages: ``seq, received_at, msg_key, line``. A replayed
    message repeats its row under the same ``seq``."""
    return read_table(spark, tables_dir, "log_lines")


def read_hit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed hit store as stored, copies included."""
    return read_table(spark, tables_dir, "hit_history")


def read_hit_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export of the legacy wide-column store, one row per cell version."""
    return read_table(spark, tables_dir, "hit_cells")


def read_traffic_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy per-hit counter sink."""
    return read_table(spark, tables_dir, "traffic_rows")


def one_per_seq(df: DataFrame) -> DataFrame:
    """Keep one row per ``seq``. Rows sharing a ``seq`` are copies of one
    message or hit (replays, double writes), so any one of them will do; the
    shuffle on ``seq`` spreads evenly whatever the visitor skew."""
    return df.dropDuplicates(["seq"])
