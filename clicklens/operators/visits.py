"""Visits and credit for payments, rebuilt from visitor and time alone.

``hits`` has one row per hit with its own ``seq``; a visitor's hits are ordered by
``(sstime, seq)``. A crawler, or an id that many clients send, can hold a large share of
all hits, so a visitor's hits are cut into hours: windows run inside an hour, and only a
few rows per hour are put together again.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.time import HOUR_MS, time_between
from clicklens.operators.journeys import PAYMENT_PAGE, campaign_of

#: A visit ends when its visitor does nothing for longer than this.
PAUSE_MS = HOUR_MS // 2


def _hour() -> Column:
    return F.expr(f"sstime div {HOUR_MS}").alias("hour")


def visits_by_inactivity(hits: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """One row per visit: its first and last hit time, hits, the pages of its first and
    last hit, and the number of session ids it carries. A late hit can join two visits."""
    inside = Window.partitionBy("uvid", "hour").orderBy("sstime", "seq")
    begins = lambda before, start: F.coalesce(time_between(before, start) > pause_ms, F.lit(False)).cast("int")
    placed = (
        hits.select("seq", "uvid", "ssid", "urlname", "sstime", _hour())
        .withColumn("begins", begins(F.lag("sstime").over(inside), F.col("sstime")))
        .withColumn("piece", F.sum("begins").over(inside))
    )
    key = ["uvid", "hour", "piece"]
    at = F.struct("sstime", "seq", "urlname")
    pieces = placed.groupBy(*key).agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("hits"))
    order = Window.partitionBy("uvid").orderBy("first")
    pieces = pieces.withColumn("begins", begins(F.lag("last.sstime").over(order), F.col("first.sstime")))
    pieces = pieces.withColumn("visit", F.sum("begins").over(order)).drop("begins")
    ids = (
        placed.select(*key, "ssid").distinct().join(pieces.select(*key, "visit"), key)
        .groupBy("uvid", "visit").agg(F.count_distinct("ssid").alias("session_ids"))
    )
    visits = pieces.groupBy("uvid", "visit").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("hits").alias("hits"))
    return visits.join(ids, ["uvid", "visit"]).select(
        "uvid", F.col("first.sstime").alias("start_ms"), F.col("last.sstime").alias("end_ms"), "hits",
        F.col("first.urlname").alias("entry_page"), F.col("last.urlname").alias("exit_page"), "session_ids",
    )


def payment_attribution(hits: DataFrame) -> DataFrame:
    """Every hit on the payment page with the visitor's last campaign up to then, in
    whatever session: ``campaign``, ``touch_seq`` and ``touch_ms``, null if there is none.

    An as-of join without a join of hits with hits: only payments and hits that name a
    campaign are kept, the last campaign is carried along inside an hour, and what an hour
    ends with is carried on to the later ones."""
    campaign = campaign_of(F.col("url"))
    touch = F.when(campaign.isNotNull(), F.struct(campaign.alias("campaign"), F.col("seq").alias("touch_seq"), F.col("sstime").alias("touch_ms")))
    pays = F.coalesce(F.col("urlname") == PAYMENT_PAGE, F.lit(False)).alias("pays")
    steps = hits.select("seq", "uvid", "sstime", _hour(), pays, touch.alias("touch")).where("pays or touch is not null")
    inside = Window.partitionBy("uvid", "hour").orderBy("sstime", "seq")
    payments = steps.withColumn("own", F.last("touch", ignorenulls=True).over(inside)).where("pays")
    hours = steps.groupBy("uvid", "hour").agg(F.max_by("touch", F.when(F.col("touch").isNotNull(), F.struct("sstime", "seq"))).alias("touch"))
    earlier = Window.partitionBy("uvid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("uvid", "hour", F.last("touch", ignorenulls=True).over(earlier).alias("carried"))
    return (
        payments.join(carried, ["uvid", "hour"], "left")
        .withColumn("credit", F.coalesce("own", "carried"))
        .select("seq", "uvid", F.col("sstime").alias("paid_ms"), "credit.campaign", "credit.touch_seq", "credit.touch_ms")
    )
