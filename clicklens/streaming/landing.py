"""Streams that land messages and hits in Parquet tables, and running
reject counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.time import timestamp_to_ms, utc_date
from clicklens.operators.parse import audit_log_lines, parse_log_lines
from clicklens.operators.reports import reject_summary
from clicklens.plans.sinks import write_batch
from clicklens.schemas import STORED_HIT_COLUMNS


def land_raw_logs(messages: DataFrame, path: str, checkpoint: str, trigger: dict = None):
    """Append de-duplicated ``messages`` to a raw landing table
    partitioned by UTC arrival day, exactly once (file sink commit log)."""
    rows = messages.select(
        "seq", "received_at", "line", utc_date(timestamp_to_ms(F.col("received_at"))).alias("arrival_day")
    )
    return (
        rows.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("arrival_day")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_hits_to_store(messages: DataFrame, path: str, checkpoint: str, trigger: dict = None):
    """Append the accepted hits of de-duplicated ``messages`` to a hit
    store partitioned by UTC day, exactly once."""
    hits = parse_log_lines(messages, dedup=False).withColumn("dt", utc_date(F.col("sstime")))
    return (
        hits.select(*STORED_HIT_COLUMNS)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("dt")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def topic_hits_to_store(messages: DataFrame, store_path: str, quarantine_path: str, checkpoint: str, trigger: dict = None):
    """Store the accepted hits of de-duplicated topic messages with their
    partition and offset, by UTC day, and quarantine the rest. A micro-batch that
    is run again replaces its own rows in both tables."""
    origin = ("partition", "offset", "received_at")

    def store(batch: DataFrame, batch_id: int) -> None:
        hits = parse_log_lines(batch, keep=origin, dedup=False).withColumn("dt", utc_date(F.col("sstime")))
        write_batch(hits, store_path, batch_id, partition_by=("dt",), spread_by=("sstime",))
        rejects = audit_log_lines(batch, dedup=False).where(F.col("reject_reason").isNotNull())
        write_batch(rejects.select("seq", *origin, "line", "reject_reason"), quarantine_path, batch_id)

    writer = messages.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def running_reject_counts(messages: DataFrame, path: str, checkpoint: str, trigger: dict = None):
    """Keep rejected-message counts per arrival day and reason up to date:
    a streaming aggregation whose complete result (one row per day and
    reason, a small table) replaces the table at ``path`` every batch."""
    counts = reject_summary(audit_log_lines(messages, dedup=False))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
