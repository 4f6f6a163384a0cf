"""Totals of the traffic rules and the engagement ratios on hits derived
from the shared ``events`` table, where sessions are eight-hour blocks per
user that cross both noon and midnight, and a second arrival order delays
every seventh hit by 200 places."""

import pytest
from pyspark.sql import functions as F

from clicklens.operators import flags as FL
from clicklens.operators import sessions as SE
from tests.conftest import data_dir


def event_hits(spark, folder):
    ev = spark.read.parquet(f"{data_dir(folder)}/events.parquet")
    ms = F.expr("timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)")
    e = ev.withColumn("ms", ms)
    return e.select(
        F.col("event_id").alias("seq"),
        (2 * F.col("event_id") + F.when(F.col("event_id") % 7 == 0, 401).otherwise(0)).alias("late_seq"),
        F.concat(F.lit("http://shop.example/"), F.col("event_type"), F.lit("/"), (F.col("event_id") % 20).cast("string")).alias("url"),
        F.concat(F.col("event_type"), F.lit(".html")).alias("urlname"),
        F.lpad(F.col("user_id").cast("string"), 20, "0").alias("uvid"),
        F.lpad((F.col("user_id") * 100000 + F.floor((F.col("ms") + 10800000) / 28800000)).cast("string"), 10, "0").alias("ssid"),
        (F.col("event_id") % 10).cast("int").alias("sscount"),
        F.col("ms").alias("sstime"),
        F.concat(F.lit("10."), (F.col("user_id") % 200).cast("string"), F.lit(".0."), (F.col("event_id") % 3).cast("string")).alias("cip"),
    )


def totals(df):
    row = df.agg(*[F.sum(c).alias(c) for c in ("pv", "uv", "vv", "newip", "newcust")]).first()
    return tuple(row)


@pytest.mark.parametrize(
    "folder,period,rule,order,expected",
    [
        ("sf0.001", "day", "event_time", "seq", (1000, 397, 742, 45, 15)),
        ("sf0.01", "day", "event_time", "seq", (10000, 4006, 7469, 450, 150)),
        ("sf0.01", "day", "first_arrival", "late_seq", (10000, 4006, 7469, 450, 150)),
        ("sf0.01", "half_day", "strict_prior", "seq", (10000, 6038, 7659, 450, 150)),
        ("sf0.01", "half_day", "strict_prior", "late_seq", (10000, 6382, 7880, 450, 150)),
    ],
)
def test_rule_totals(spark, folder, period, rule, order, expected):
    hits = event_hits(spark, folder)
    if order == "late_seq":
        hits = hits.drop("seq").withColumnRenamed("late_seq", "seq")
    assert totals(FL.traffic_flags(hits, rule, period)) == expected


@pytest.mark.parametrize(
    "folder,expected",
    [
        ("sf0.001", (1, 0.0, 1630653.0, 1.0)),
        ("sf0.01", (61, 0.885246, 346537.278689, 1.131148)),
    ],
)
def test_engagement_at_fixed_time(spark, folder, expected):
    row = SE.engagement_at(event_hits(spark, folder), 1705327200000).first()
    got = (row["sessions"], round(row["br"], 6), round(row["avgtime"], 6), round(row["avgdeep"], 6))
    assert got == expected
