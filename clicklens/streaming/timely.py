"""Hits of a stream that arrive in time, kept in a table that further streams read.

A hit is kept when ``R - lateness <= sstime <= received_at``, where ``R`` is the
newest ``received_at`` among the messages up to its own ``seq``: hits from clocks
ahead of their arrival are dropped, and so are hits older than the lateness bound
when they arrive. So no kept hit is older than the newest kept one by more than
``lateness``, and a watermark of that delay drops none. Lines are parsed first; a
rejected message only leaves its time of arrival. Between micro-batches one number
is kept, the newest ``received_at``.

A micro-batch that runs again appends its hits again, so what reads them must not
change with copies of a hit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicklens.functions.time import timestamp_to_ms
from clicklens.operators.parse import dissect
from clicklens.operators.scan import prefix_extreme
from clicklens.plans.sinks import append, read_if_present, write_batch
from clicklens.schemas import HITS

AVAILABLE = {"availableNow": True}


class TimelyHits:
    """Keeps ``seq`` and ``columns`` (``sstime`` among them) of the hits in time."""

    def __init__(self, spark: SparkSession, root: str, lateness_ms: int, columns: tuple[str, ...]):
        self.spark = spark
        self.lateness_ms = lateness_ms
        self.columns = columns
        self.schema = T.StructType([HITS[c] for c in ("seq", *columns)])
        self.kept_path = f"{root}/kept_hits"
        self.marks_path = f"{root}/marks"

    def _keep(self, batch: DataFrame, batch_id: int) -> None:
        d = dissect(F.col("line"))
        hit = F.when(d["reject_reason"].isNull(), F.struct(*(d[c].alias(c) for c in self.columns)))
        messages = batch.select("seq", timestamp_to_ms(F.col("received_at")).alias("received_ms"), hit.alias("hit")).persist()
        try:
            marks = read_if_present(self.spark, self.marks_path)
            before = None if marks is None else marks.where(F.col("batch") < batch_id).agg(F.max("received_ms")).first()[0]
            newest = prefix_extreme(messages, [], "seq", F.col("received_ms"), how="max", inclusive=True, out="newest")
            newest = newest.withColumn("newest", F.greatest("newest", F.lit(before).cast("long")))
            in_time = (F.col("hit.sstime") >= F.col("newest") - self.lateness_ms) & (F.col("hit.sstime") <= F.col("received_ms"))
            append(newest.where(in_time).select("seq", "hit.*"), self.kept_path)
            write_batch(messages.agg(F.greatest(F.max("received_ms"), F.lit(before).cast("long")).alias("received_ms")), self.marks_path, batch_id)
        finally:
            messages.unpersist()

    def take_hits(self, messages: DataFrame, checkpoint: str, trigger: dict = AVAILABLE) -> StreamingQuery:
        """Start to keep the hits in time of de-duplicated ``messages``."""
        append(self.spark.createDataFrame([], self.schema), self.kept_path)
        writer = messages.writeStream.foreachBatch(self._keep).option("checkpointLocation", checkpoint)
        return writer.trigger(**trigger).start()

    def kept_hits(self) -> DataFrame:
        """The kept hits as a stream."""
        return self.spark.readStream.schema(self.schema).parquet(self.kept_path)
