"""The click-log stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.schemas import LOG_LINES
from clicklens.sources.workspace import is_file

#: Every offset of a partition lies below this.
OFFSETS = 10**15 + 1
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state on the executors' disks rather than in their memory."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int = None, schema=LOG_LINES) -> DataFrame:
    """Log messages landed as Parquet files under the folder ``path``, read
    with an explicit schema; files are taken in modification-time
    order, ``max_files_per_trigger`` at a time. A single file is streamed
    through its folder with a file-name filter."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_kafka_log_stream(spark: SparkSession, bootstrap_servers: str, topic: str, options: dict = None) -> DataFrame:
    """Log messages from a Kafka topic (needs the Kafka connector on the
    classpath), as :func:`topic_messages`."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .options(**(options or {}))
        .load()
    )
    return topic_messages(raw)


def topic_messages(records: DataFrame) -> DataFrame:
    """Log messages from the records of a topic. Offsets count within a
    partition, so every partition gets its own range of ``seq``: it tells
    messages of different partitions apart, grows with the offset, stays the
    same in every run and lies above 10^15, clear of the ids of other sources.
    No order holds between partitions. ``received_at`` is the broker's time."""
    return records.select(
        "partition",
        "offset",
        ((F.col("partition").cast("long") + 1) * F.lit(OFFSETS) + F.col("offset")).alias("seq"),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("line"),
    )


def one_per_message(stream: DataFrame, replay_horizon: str = None) -> DataFrame:
    """Drop replayed messages (same ``seq``). Without ``replay_horizon``
    every ``seq`` is remembered in the state store, which is exact. With a
    horizon such as ``"2 days"`` the state only covers replays arriving
    within it of the newest ``received_at``, which bounds the state."""
    use_rocksdb_state(stream.sparkSession)
    if replay_horizon:
        return stream.withWatermark("received_at", replay_horizon).dropDuplicatesWithinWatermark(["seq"])
    return stream.dropDuplicates(["seq"])
