"""Small DataFrame helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.sources.workspace import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there, so
    that later steps neither repeat its work nor depend on an executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def fold(key: str, n: int) -> Column:
    """The fold (0 to ``n`` - 1) of a row: crc32 of its key as text, mod ``n``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % F.lit(n)


def about(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` if it has at most ``rows`` rows, else about that many, chosen by a
    hash of ``key``: the same rows on every run, without a shuffle."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) < F.lit(int(rows / total * (1 << 30))))


#: Rows of ids that are sent to every executor; they take 16 bytes each.
BROADCAST_IDS = 1 << 20


def bounded_ids(ids: DataFrame) -> DataFrame:
    """``ids`` written out and, if there are few enough, marked for broadcast, so
    that the texts they are joined with need not be shuffled."""
    ids = cut_lineage(ids)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
