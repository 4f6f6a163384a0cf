"""Usual routes: sequences of pages that many sessions visit in the same order."""

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A route is usual if at least this share of all sessions follows it, and at least this number.
LEAST_SHARE, LEAST_SESSIONS = 0.01, 5


def frequent_routes(hits: DataFrame, least_share: float = LEAST_SHARE, least_sessions: int = LEAST_SESSIONS) -> DataFrame:
    """``pages``, ``sessions`` and ``share`` of every route of two or more pages that
    enough sessions follow, other pages between them or not. The names of the pages that
    a session visits form one value, so one task holds those of a very long session.

    ``hits`` has one row per hit with its own ``seq``. A route holds only pages that enough
    sessions visit, so other hits are dropped before a session's pages are listed."""
    total = hits.select("ssid").distinct().count()
    needed = max(least_sessions, math.ceil(least_share * total - 1e-9))
    usual = hits.where("urlname is not null").groupBy("urlname").agg(F.count_distinct("ssid").alias("n")).where(F.col("n") >= needed)
    sessions = (
        hits.join(usual.select("urlname"), "urlname", "left_semi").groupBy("ssid")
        .agg(F.sort_array(F.collect_list(F.struct("sstime", "seq", "urlname"))).alias("steps"))
        .select(F.transform("steps", lambda step: F.array(step["urlname"])).alias("sequence"))
        .where(F.size("sequence") > 1)
    )
    # Half a session less, so that rounding the share can't raise the number needed.
    support = min(1.0, (needed - 0.5) / max(1, sessions.count()))
    miner = PrefixSpan(minSupport=support, maxPatternLength=2**31 - 1, sequenceCol="sequence")
    routes = miner.findFrequentSequentialPatterns(sessions).where((F.size("sequence") > 1) & (F.col("freq") >= needed))
    return routes.select(F.flatten("sequence").alias("pages"), F.col("freq").alias("sessions"), (F.col("freq") / F.lit(total)).alias("share"))
