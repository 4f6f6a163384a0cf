"""Visitors that are active round the clock, such as crawlers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.time import HOUR_MS, in_calendar, utc_date, utc_floor

#: Different hours of one UTC day in which only a robot is active.
ROBOT_HOURS = 20
#: Robots up to which their ids are sent to every executor; they take about 100 bytes each.
BROADCAST_ROBOTS = 1 << 19


def find_robots(hits: DataFrame, hours: int = ROBOT_HOURS) -> DataFrame:
    """``uvid``, ``first_day`` and ``robot_days`` of every visitor that has hits in at
    least ``hours`` hours of a UTC day. Copies of a hit change nothing."""
    hour = utc_floor(in_calendar(F.col("sstime")), HOUR_MS)
    active = hits.select("uvid", utc_date(F.col("sstime")).alias("day"), hour.alias("hour")).where("day is not null").distinct()
    days = active.groupBy("uvid", "day").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= hours)
    return days.groupBy("uvid").agg(F.min("day").alias("first_day"), F.count(F.lit(1)).alias("robot_days"))


def split_hits(hits: DataFrame, robots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The hits of ``robots`` and all others. Robots have many hits, so their few ids are
    broadcast if they are few, and hits stay where they are."""
    ids = robots.select("uvid")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_ROBOTS else ids
    return hits.join(ids, "uvid", "left_semi"), hits.join(ids, "uvid", "left_anti")


def robot_report(robots: DataFrame, robot_hits: DataFrame, all_hits: int) -> DataFrame:
    """``robots`` with their hits, sessions, addresses and share of ``all_hits``."""
    activity = robot_hits.groupBy("uvid").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ssid").alias("sessions"), F.count_distinct("cip").alias("ips")
    )
    return robots.join(activity, "uvid").withColumn("share", F.col("hits") / F.lit(all_hits))
