"""Laws the jobs must obey on the sample tables, round trips, and checks
against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from clicklens.functions.time import utc_date
from clicklens.operators import cells as C
from clicklens.operators import flags as FL
from clicklens.operators import reports as R
from clicklens.operators.scan import prefix_extreme
from clicklens.plans import job
from clicklens.sources.tables import one_per_seq, read_hit_history
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("rule", ["event_time", "first_arrival"])
def test_flags_sum_to_distinct_counts(spark, rule):
    hits = one_per_seq(read_hit_history(spark, data_dir("odd")))
    flags = FL.traffic_flags(hits, rule)
    joined = flags.join(hits, "seq").withColumn("day", utc_date(F.col("sstime")))
    per_day = joined.groupBy("day").agg(
        F.sum("uv").alias("uv"), F.count_distinct("uvid").alias("d_uv"),
        F.sum("vv").alias("vv"), F.count_distinct("ssid").alias("d_vv"),
    )
    assert per_day.where("uv != d_uv OR vv != d_vv").count() == 0
    totals = joined.agg(F.sum("newcust"), F.count_distinct("uvid"), F.sum("newip"), F.count_distinct("cip")).first()
    assert totals[0] == totals[1] and totals[2] == totals[3]


def test_flags_do_not_depend_on_partitioning(spark):
    hits = read_hit_history(spark, data_dir("odd"))
    base = FL.traffic_flags(hits).toPandas()
    shuffled = hits.repartition(13, F.rand(7))
    assert_same(FL.traffic_flags(shuffled), base, "repartitioned")


def test_cells_round_trip(spark):
    hits = one_per_seq(read_hit_history(spark, data_dir("sf0.01")))
    cells = C.hits_to_cells(hits)
    back = C.cells_to_hits(cells)
    keys = C.hit_row_keys(hits)
    unique = keys.groupBy("row_key").count().where("count = 1").select("row_key")
    expected = (
        hits.join(keys, "seq").join(unique, "row_key")
        .select("row_key", "url", "urlname", "uvid", "ssid",
                F.when(F.col("sscount").cast("long") != F.col("sstime"), F.col("sscount")).alias("sscount"),
                "sstime", "cip", F.col("seq").alias("written_ms"))
    )
    assert_same(back.join(unique, "row_key"), expected.toPandas(), "round trip")


@pytest.mark.parametrize("name,key", [("approx_daily_distinct_counts", "day"), ("approx_hourly_sessions", "hour_start")])
def test_approximate_counts_within_tolerance(spark, name, key):
    tables = data_dir("sf0.01")
    got = job(name)(spark, tables)
    if name == "approx_daily_distinct_counts":
        exact = job("daily_distinct_counts")(spark, tables).select("day", "visitors", "sessions", "ips")
        cols = ["visitors", "sessions", "ips"]
    else:
        hits = one_per_seq(read_hit_history(spark, tables))
        exact = hits.groupBy(F.timestamp_millis(F.col("sstime") - F.pmod("sstime", F.lit(3600000))).alias("hour_start")).agg(
            F.count_distinct("ssid").alias("sessions"))
        cols = ["sessions"]
    est = got.select(key, *[F.col(c).alias(f"est_{c}") for c in cols])
    pairs = est.join(exact, key, "full_outer").collect()
    assert pairs
    for r in pairs:
        for c in cols:
            assert r[f"est_{c}"] is not None and r[c] is not None, r
            assert abs(r[f"est_{c}"] - r[c]) <= max(2, 0.05 * r[c]), (r, c)


def test_prefix_scan_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abc"), i * 7 + rnd.randint(0, 6), rnd.randint(0, 50)) for i in range(1, 400)]
    rows += [("hot", 10_000 + i, rnd.randint(0, 1000)) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    expected = {}
    for k in {r[0] for r in rows}:
        prev = None
        for _, o, v in sorted((r for r in rows if r[0] == k), key=lambda r: r[1]):
            expected[(k, o)] = prev
            prev = v if prev is None else min(prev, v)
    for blocks in (1, 7, 50):
        got = prefix_extreme(df, ["k"], "o", F.col("v"), "min", inclusive=False, out="p", blocks=blocks)
        assert {(r["k"], r["o"]): r["p"] for r in got.collect()} == expected


def test_traffic_report_hours_sum_to_days(spark):
    tables = data_dir("odd")
    traffic = spark.read.parquet(f"{tables}/traffic_rows.parquet")
    hourly = R.traffic_report(traffic, "hour").groupBy(F.to_date("hour_start").alias("day")).agg(
        *[F.sum(c).alias(c) for c in ("pv", "uv", "vv", "newip", "newcust")])
    assert_same(hourly, R.traffic_report(traffic, "day").toPandas(), "hours to days")


def test_strict_flags_do_not_depend_on_blocks_on_skewed_data(spark):
    hits = read_hit_history(spark, data_dir("odd"))
    one = FL.traffic_flags(hits, "strict_prior", "half_day", blocks=1).toPandas()
    assert_same(FL.traffic_flags(hits, "strict_prior", "half_day", blocks=97), one, "blocks")
    legacy_one = FL.traffic_flags_legacy_exact(hits, blocks=1).toPandas()
    assert_same(FL.traffic_flags_legacy_exact(hits, blocks=97), legacy_one, "legacy blocks")


def test_store_scan_prunes_days_and_pushes_time(spark):
    import contextlib
    import io
    import tempfile

    from clicklens.sources.store import read_store, scan_time_range, write_hits

    hits = read_hit_history(spark, data_dir("sf0.01"))
    path = tempfile.mkdtemp(prefix="clicklens-store-") + "/hit_store"
    write_hits(one_per_seq(hits), path)
    start, end = 1771545600000, 1771740000000
    scanned = scan_time_range(read_store(spark, path), start, end)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        scanned.explain()
    plan = out.getvalue()
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "dt" in partition_filters
    assert "sstime" in pushed
    expected = one_per_seq(hits).where((F.col("sstime") >= start) & (F.col("sstime") < end))
    assert scanned.count() == expected.count()


@pytest.mark.parametrize(
    "name,most",
    [("traffic_flags", 2), ("traffic_flags_first_arrival", 2), ("daily_traffic_from_logs", 2),
     ("engagement_series", 3), ("daily_engagement", 3), ("cells_to_hits", 1)],
)
def test_core_plans_keep_their_shuffle_count(spark, name, most):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(name)(spark, data_dir("sf0.001")).explain()
    assert out.getvalue().count("Exchange hashpartitioning") <= most
