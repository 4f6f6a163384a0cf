"""What visitors do on the site: campaigns, the way to payment, pages, returns.

``hits`` has one row per hit with its own ``seq``. A session is the set of hits
sharing an ``ssid``, in the order of ``(sstime, seq)``. A crawler's session can
hold a large share of all hits, so no window or join here takes a session as a
whole: sessions are cut into hours or spread over salts, and only one row per
piece is put together again.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.time import HOUR_MS, utc_date

CART_PAGE, PAYMENT_PAGE = "cart.html", "pay.html"
FUNNEL = ("list.html", CART_PAGE, PAYMENT_PAGE)
CAMPAIGN_FIELD = "utm_campaign="
#: Pieces into which a session's hits are dealt where they meet its earlier steps.
SALTS = 32
#: The longest BIGINT, for times between hits that none can hold.
_LONGEST = (1 << 63) - 1


def campaign_of(url: Column) -> Column:
    """The campaign named in the query part of ``url``, as written there; NULL
    if there is none or its name is empty."""
    query = F.get(F.split(F.substring_index(url, "#", 1), r"\?", 2), 1)
    field = F.get(F.filter(F.split(query, "&", -1), lambda piece: piece.startswith(CAMPAIGN_FIELD)), 0)
    return F.nullif(F.substring(field, len(CAMPAIGN_FIELD) + 1, (1 << 31) - 1), F.lit(""))


def campaign_report(hits: DataFrame) -> DataFrame:
    """Per campaign (that of a session's first hit): its sessions, their hits,
    the visitors whose first hit ever lies in them, and the sessions that reach
    the payment page."""
    first = F.min(F.struct("sstime", "seq", "campaign"))
    sessions = hits.withColumn("campaign", campaign_of(F.col("url"))).groupBy("ssid").agg(
        first.alias("first"), F.count(F.lit(1)).alias("hits"), F.coalesce(F.max(F.col("urlname") == PAYMENT_PAGE), F.lit(False)).alias("pays")
    )
    newcomers = (
        hits.groupBy("uvid").agg(F.min(F.struct("sstime", "seq", "ssid")).alias("first"))
        .groupBy(F.col("first.ssid").alias("ssid")).agg(F.count(F.lit(1)).alias("newcomers"))
    )
    return sessions.join(newcomers, "ssid", "left").groupBy(F.col("first.campaign").alias("campaign")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("hits").alias("hits"),
        F.coalesce(F.sum("newcomers"), F.lit(0)).cast("long").alias("new_visitors"),
        F.count_if("pays").alias("paying_sessions"),
    )


def checkout_funnel(hits: DataFrame, pages: tuple = FUNNEL) -> DataFrame:
    """Per UTC day of a session's first hit and step: the sessions that visit
    ``pages`` in this order up to the step, other pages between them or not, and
    their share of the day's sessions."""
    placed = hits.select("ssid", "urlname", F.struct("sstime", "seq").alias("at"))
    sessions = placed.groupBy("ssid").agg(
        F.min("at").alias("start"), F.min(F.when(F.col("urlname") == pages[0], F.col("at"))).alias("reached")
    ).select("ssid", utc_date(F.col("start.sstime")).alias("day"), "reached")
    reached = sessions.where("reached is not null")
    arrivals = sessions.select("day", F.lit(0).alias("step")).unionByName(reached.select("day", F.lit(1).alias("step")))
    for step, page in enumerate(pages[1:], 2):
        visits = placed.where(F.col("urlname") == page).select("ssid", "at", F.pmod("at.seq", F.lit(SALTS)).alias("salt"))
        waiting = reached.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
        reached = (
            visits.join(waiting, ["ssid", "salt"]).where(F.col("at") > F.col("reached"))
            .groupBy("ssid", "day").agg(F.min("at").alias("reached"))
        )
        arrivals = arrivals.unionByName(reached.select("day", F.lit(step).alias("step")))
    counts = arrivals.groupBy("day").agg(*[F.count_if(F.col("step") == i).alias(f"n{i}") for i in range(len(pages) + 1)])
    steps = [F.struct(F.lit(i).alias("step"), F.lit(page).alias("urlname"), F.col(f"n{i}").alias("sessions")) for i, page in enumerate(pages, 1)]
    return counts.select("day", "n0", F.inline(F.array(*steps))).select(
        "day", "step", "urlname", "sessions", (F.col("sessions") / F.col("n0")).alias("share")
    )


def _median(times: DataFrame) -> DataFrame:
    """Per ``urlname`` the smallest of its ``ms`` that at least half of them do
    not exceed. Times are counted first, then the second that holds the median is
    found, then the time in it: no task sees all times of a page."""
    counted = times.groupBy("urlname", "ms").agg(F.count(F.lit(1)).alias("n")).withColumn("second", F.expr("ms div 1000"))
    by_second = Window.partitionBy("urlname").orderBy("second")
    seconds = (
        counted.groupBy("urlname", "second").agg(F.sum("n").alias("inside"))
        .withColumn("upto", F.sum("inside").over(by_second))
        .withColumn("total", F.sum("inside").over(Window.partitionBy("urlname")))
        .where("2 * upto >= total and 2 * (upto - inside) < total")
        .select(F.col("urlname").alias("page"), F.col("second").alias("at"), (F.col("upto") - F.col("inside")).alias("before"), "total")
    )
    found = counted.join(seconds, F.col("urlname").eqNullSafe(F.col("page")) & (F.col("second") == F.col("at")))
    inside = Window.partitionBy("urlname").orderBy("ms")
    return (
        found.withColumn("upto", F.col("before") + F.sum("n").over(inside))
        .where("2 * upto >= total").groupBy("urlname").agg(F.min("ms").alias("median_ms"))
    )


def page_report(hits: DataFrame) -> DataFrame:
    """Per page name (NULL is one more): views, distinct visitors and sessions,
    sessions that start, end and only consist there, and the median time until
    the session's next hit."""
    hits = hits.select("seq", "sstime", "ssid", "uvid", "urlname", F.expr(f"sstime div {HOUR_MS}").alias("hour"))
    views = hits.groupBy("urlname").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("uvid").alias("visitors"), F.count_distinct("ssid").alias("sessions")
    )
    place = F.struct("sstime", "seq", "urlname")
    hours = hits.groupBy("ssid", "hour").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n"))
    sessions = hours.groupBy("ssid").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    ends = sessions.select(F.inline(F.array(
        F.struct(F.col("first.urlname").alias("urlname"), F.lit(1).alias("entry"), F.lit(0).alias("exit"), (F.col("n") == 1).cast("int").alias("bounce")),
        F.struct(F.col("last.urlname").alias("urlname"), F.lit(0).alias("entry"), F.lit(1).alias("exit"), F.lit(0).alias("bounce")),
    ))).groupBy("urlname").agg(F.sum("entry").alias("entries"), F.sum("exit").alias("exits"), F.sum("bounce").alias("bounces"))

    within = F.lead("sstime").over(Window.partitionBy("ssid", "hour").orderBy("sstime", "seq"))
    across = F.lead("first.sstime").over(Window.partitionBy("ssid").orderBy("hour"))
    followed = hits.select("urlname", "sstime", within.alias("next")).unionByName(
        hours.select(F.col("last.urlname").alias("urlname"), F.col("last.sstime").alias("sstime"), across.alias("next"))
    ).where("next is not null")
    medians = _median(followed.select("urlname", F.coalesce(F.try_subtract("next", "sstime"), F.lit(_LONGEST)).alias("ms")))

    together = views.unionByName(ends, allowMissingColumns=True).unionByName(medians, allowMissingColumns=True)
    names = ["views", "visitors", "sessions", "entries", "exits", "bounces"]
    return together.groupBy("urlname").agg(
        *[F.coalesce(F.max(name), F.lit(0)).cast("long").alias(name) for name in names], F.max("median_ms").alias("median_ms")
    )


def visitor_retention(hits: DataFrame) -> DataFrame:
    """Per UTC day on which visitors were first seen, and number of days since:
    how many of them have a hit then, and their share. Copies of a hit change
    nothing; hits without a date are left out."""
    days = hits.select("uvid", utc_date(F.col("sstime")).alias("day")).where("day is not null").distinct()
    since = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("uvid")))
    counts = since.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_number")).agg(F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("day_number") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("visitors") / F.col("cohort_size"))
