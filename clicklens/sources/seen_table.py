"""First-seen keys of all loaded hits, as a table that batches look up and extend.

A row tells that a batch brought a hit of ``(kind, key, period_start)`` with a smaller
``seq`` than any before: the row of smallest ``seq`` counts. Batches only append, so a
load writes no more than its own keys, however long the history is. The table is
partitioned by a hash of the key, so a batch reads only the buckets its keys fall in.

Rows written twice change nothing, so a batch that failed midway can simply run again.
One batch writes at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.flags import KEY_COLS, key_rows
from clicklens.sources.workspace import is_file

#: Choose it such that a bucket holds a few million keys.
BUCKETS = 16
_ROWS = "kind string, key string, period_start bigint, first_seq bigint, batch string, bucket int"


def first_hits(hits: DataFrame, period: str = "day", zone: str = "UTC") -> DataFrame:
    """``kind, key, period_start, seq, sstime`` of the hit of smallest ``seq`` of every key."""
    rows = key_rows(hits.select("seq", "uvid", "ssid", "cip", "sstime"), period, zone)
    return rows.groupBy(*KEY_COLS).agg(F.min(F.struct("seq", "sstime")).alias("f")).select(*KEY_COLS, "f.seq", "f.sstime")


class SeenTable:
    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets

    def exists(self) -> bool:
        """Whether a first write has finished."""
        return is_file(self.spark, f"{self.path}/_SUCCESS")

    def _bucket(self):
        return F.pmod(F.xxhash64("kind", "key"), F.lit(self.buckets)).cast("int")

    def _touched(self, firsts: DataFrame) -> list[int]:
        """The buckets that keys fall in; there are at most ``buckets``."""
        return [row[0] for row in firsts.select(self._bucket()).distinct().collect()]

    def look_up(self, firsts: DataFrame, batch_id: str) -> DataFrame:
        """``firsts`` with ``first_seq`` and ``batch`` of the key in the table, null if it
        has none. Rows that ``batch_id`` itself wrote in an earlier run don't count.
        ``firsts`` is read several times: only keys of its buckets and periods are looked at."""
        if not self.exists():
            return firsts.withColumns({"first_seq": F.lit(None).cast("long"), "batch": F.lit(None).cast("string")})
        periods = firsts.select(F.col("period_start").alias("period")).distinct()
        known = self.spark.read.schema(_ROWS).parquet(self.path).where(F.col("bucket").isin(self._touched(firsts)))
        known = known.join(F.broadcast(periods), F.col("period_start").eqNullSafe(F.col("period")), "left_semi")
        own, held = F.struct("seq", "sstime").alias("own"), F.struct("first_seq", "batch").alias("held")
        both = firsts.select(*KEY_COLS, own).unionByName(known.select(*KEY_COLS, held), allowMissingColumns=True)
        found = both.groupBy(*KEY_COLS).agg(F.min("own").alias("own"), F.min("held").alias("held")).where("own is not null")
        other = lambda c: F.when(F.col("held.batch") != F.lit(str(batch_id)), F.col(f"held.{c}")).alias(c)
        return found.select(*KEY_COLS, "own.*", other("first_seq"), other("batch"))

    def fold(self, firsts: DataFrame, batch_id: str) -> None:
        """Add the keys of ``firsts`` as those of ``batch_id``; a smaller ``seq`` wins."""
        rows = firsts.select(*KEY_COLS, F.col("seq").alias("first_seq"), F.lit(str(batch_id)).alias("batch"))
        rows.withColumn("bucket", self._bucket()).repartition("bucket").write.mode("append").partitionBy("bucket").parquet(self.path)
