"""Distinct visitors of any range of days, from one small sketch per day.

A HyperLogLog sketch stands for the set of a day's visitors. Its size is bounded whatever
their number, sketches merge, and the merged one counts a visitor of several days once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.time import utc_date

#: Base-2 logarithm of a sketch's slots: a standard error of 0.8 %, in 8 KB a day.
SKETCH_SIZE = 14
SUMMARY = "day date, sketch binary"


def summarise_days(hits: DataFrame) -> DataFrame:
    """``day`` and ``sketch`` of its visitors; copies of a hit change nothing."""
    days = hits.select(utc_date(F.col("sstime")).alias("day"), "uvid").where("day is not null")
    return days.groupBy("day").agg(F.hll_sketch_agg("uvid", SKETCH_SIZE).alias("sketch"))


def active_visitors(summaries: DataFrame, ranges: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For every day with a summary and every number of days in ``ranges``: about how many
    distinct visitors the days up to and including it had. A day may have several
    summaries, as when late hits were added to it."""
    days = summaries.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    spread = days.select("sketch", "day", F.explode(F.array(*map(F.lit, ranges))).alias("days"))
    spread = spread.select("sketch", "days", F.explode(F.sequence(F.col("day"), F.expr("date_add(day, days - 1)"))).alias("day"))
    unions = spread.join(days.select("day"), "day", "left_semi").groupBy("day", "days").agg(F.hll_union_agg("sketch").alias("sketch"))
    return unions.select("day", "days", F.hll_sketch_estimate("sketch").alias("visitors"))
