"""The typed hit store: Parquet partitioned by the UTC day ``dt`` of the
hit time, rows sorted by ``sstime`` inside each day.

Scans put bounds on both ``sstime`` and ``dt``: Catalyst does not derive the
partition bounds from the time bounds by itself, and with both the scan
prunes whole days and pushes the time range into the Parquet reader.

A store can be rewritten while it is read. Each rewrite is a new version in a folder of
its own, and a small pointer file, replaced in one step, names the version that counts:
a reader sees the old version or the new one, never a mix.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import utc_date
from clicklens.schemas import STORED_HIT_COLUMNS, STORED_HITS
from clicklens.sources.tables import one_per_seq
from clicklens.sources.workspace import is_file


def scan_time_range(store: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Stored hits with ``start_ms <= sstime < end_ms``, one per ``seq``."""
    cond = (F.col("sstime") >= F.lit(start_ms)) & (F.col("sstime") < F.lit(end_ms))
    if "dt" in store.columns:
        cond = cond & F.col("dt").between(utc_date(F.lit(start_ms)), utc_date(F.lit(end_ms - 1)))
    return one_per_seq(store.where(cond))


def scan_by_value(store: DataFrame, column: str, value) -> DataFrame:
    """Stored hits whose ``column`` equals ``value`` exactly; NULL never
    matches. The equality is pushed into the Parquet reader."""
    return one_per_seq(store.where(F.col(column) == F.lit(value)))


def scan_key_pattern(hits: DataFrame, start_ms: int, end_ms: int, pattern: str) -> DataFrame:
    """Hits carrying a ``row_key`` whose 13-digit time prefix lies in
    ``[start_ms, end_ms)`` and whose whole key matches ``pattern``. The
    bounds are compared as text with the key, so an export sorted by key is
    read only where they fall; prefer
    :func:`scan_by_value` for a single id, since equality is pushed down."""
    lo, hi = f"{start_ms:013d}", f"{end_ms:013d}"
    prefix = F.substring(F.col("row_key"), 1, 13)
    cond = (
        prefix.rlike(r"^[0-9]{13}\z")
        & (F.col("row_key") >= F.lit(lo))
        & (F.col("row_key") < F.lit(hi))
        & F.col("row_key").rlike(pattern)
    )
    return hits.where(cond)


def time_ordered(hits: DataFrame) -> DataFrame:
    """Range-partition hits by ``(dt, sstime)`` and sort each partition, so
    every written file holds a contiguous, sorted slice of one day. A busy
    day is spread over as many tasks as its size needs; hashing on ``dt``
    alone would send a whole day to one task."""
    return hits.repartitionByRange("dt", "sstime").sortWithinPartitions("dt", "sstime")


def new_batch_id() -> str:
    """An id that no other load has."""
    return f"load-{uuid.uuid4().hex}"


def batch_path(path: str, batch_id) -> str:
    """Folder of one batch of the table at ``path``."""
    return f"{path}/batch={batch_id}"


def write_hits(hits: DataFrame, path: str, mode: str = "append", batch_id=None) -> None:
    """Write hits to the store at ``path`` partitioned by ``dt`` (added
    from ``sstime`` when missing), sorted by ``sstime`` in each day.

    With ``batch_id`` the rows go to ``batch=<id>/dt=<day>`` and replace all
    rows of that batch, also on days that a rerun no longer has. Reads of ``path`` see
    ``batch`` as an extra column; select :data:`STORED_HIT_COLUMNS`."""
    df = hits if "dt" in hits.columns else hits.withColumn("dt", utc_date(F.col("sstime")))
    df = df.select(*STORED_HIT_COLUMNS)
    if batch_id is not None:
        path, mode = batch_path(path, batch_id), "overwrite"
    time_ordered(df).write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("dt").parquet(path)


#: Columns by which single visitors, sessions or addresses are looked up.
ID_COLUMNS = ("uvid", "ssid", "cip")
#: Batch that holds all hits a version began with.
COMPACTED = "compacted"
_POINTER, _VERSIONS = "_current", "_versions"


def store_location(spark: SparkSession, path: str) -> str:
    """The folder that holds the current version of the store at ``path``: the one its
    pointer names, or ``path`` itself if it was never rewritten. A job takes it once, at
    its start, and reads and writes there."""
    if not is_file(spark, f"{path}/{_POINTER}"):
        return path
    pointer = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{_POINTER}")
    stream = pointer.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(pointer)
    try:
        return f"{path}/{_VERSIONS}/{stream.readUTF()}"
    finally:
        stream.close()


def switch_store(spark: SparkSession, path: str, version: str) -> None:
    """Let the store at ``path`` point to ``version``. The pointer is written under another
    name and then renamed over the old one."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs = jvm.org.apache.hadoop.fs
    pointer, draft = fs.Path(f"{path}/{_POINTER}"), fs.Path(f"{path}/{_POINTER}.{version}")
    stream = draft.getFileSystem(conf).create(draft)
    stream.writeUTF(version)
    stream.close()
    options = spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
    options[0] = fs.Options.Rename.OVERWRITE
    fs.FileContext.getFileContext(pointer.toUri(), conf).rename(draft, pointer, options)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Hits of the current version of a store written by :func:`write_hits`."""
    return spark.read.schema(STORED_HITS).parquet(store_location(spark, path)).select(*STORED_HIT_COLUMNS)


def compact(store: DataFrame, path: str) -> None:
    """Make ``store`` without repeated rows the new version of the store at ``path``,
    partitioned by ``dt`` and sorted by ``sstime``. Earlier versions stay in place for
    those who still read them. No load may run meanwhile, and the loads whose rows are
    now together, as one batch, can't be repeated any more.

    Bloom filters on :data:`ID_COLUMNS` let :func:`scan_by_value` skip the row groups
    that do not hold an id, though ids are spread over the whole store."""
    version = uuid.uuid4().hex
    hits = one_per_seq(store)
    hits = hits if "dt" in hits.columns else hits.withColumn("dt", utc_date(F.col("sstime")))
    blooms = {f"parquet.bloom.filter.enabled#{c}": "true" for c in ID_COLUMNS} | {"parquet.bloom.filter.adaptive.enabled": "true"}
    ordered = time_ordered(hits.select(*STORED_HIT_COLUMNS))
    ordered.write.options(**blooms).partitionBy("dt").parquet(batch_path(f"{path}/{_VERSIONS}/{version}", COMPACTED))
    switch_store(store.sparkSession, path, version)
