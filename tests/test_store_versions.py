"""A store that is rewritten while it is read, and look-ups of single ids in it."""

from pyspark.sql import functions as F

from clicklens.sources.store import compact, read_store, scan_by_value, store_location, switch_store, write_hits

DAY = 1772323200000
HITS = "seq long, url string, urlname string, uvid string, ssid string, sscount int, sstime long, cip string"


def hits(spark, seqs):
    return spark.createDataFrame([(i, "u", "p", f"v{i}", "s", 1, DAY + i, "c") for i in seqs], HITS)


def test_readers_see_one_version(spark, tmp_path):
    path = str(tmp_path / "store")
    write_hits(hits(spark, [1, 1, 2]), path)
    before = read_store(spark, path)
    compact(before, path)
    assert sorted(r.seq for r in before.collect()) == [1, 1, 2]  # a reader that began earlier is not disturbed
    first = store_location(spark, path)
    held = read_store(spark, path)
    assert sorted(r.seq for r in held.collect()) == [1, 2]
    # Loads go on in the current version.
    write_hits(hits(spark, [3]), store_location(spark, path), batch_id="b")
    compact(read_store(spark, path), path)
    assert sorted(r.seq for r in read_store(spark, path).collect()) == [1, 2, 3]
    assert store_location(spark, path) != first
    switch_store(spark, path, first.rsplit("/", 1)[1])
    assert store_location(spark, path) == first


def test_row_groups_without_an_id_are_skipped(spark, tmp_path):
    # Ids in an order of their own, so that smallest and largest values of a row group tell nothing.
    n = 40_000
    made = spark.range(n).select(
        F.col("id").alias("seq"), F.lit("u").alias("url"), F.lit("p").alias("urlname"), F.md5(F.col("id").cast("string")).alias("uvid"),
        F.lit("s").alias("ssid"), F.lit(1).alias("sscount"), (F.lit(DAY) + F.col("id")).alias("sstime"), F.lit("c").alias("cip"),
    )
    path = str(tmp_path / "store")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        compact(made, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    store = spark.read.parquet(store_location(spark, path))
    assert len(store.inputFiles()) == 8

    def rows_read(visitor: str) -> int:
        found = store.where(F.col("uvid") == visitor)
        found._jdf.queryExecution().executedPlan().executeCollect()
        leaf = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        return leaf.metrics().apply("numOutputRows").value()

    wanted = made.where("seq = 777").first().uvid
    assert [r.seq for r in scan_by_value(store, "uvid", wanted).collect()] == [777]
    assert 0 < rows_read(wanted) <= n // 4
    assert rows_read("no such visitor") == rows_read("f" * 32) == 0
