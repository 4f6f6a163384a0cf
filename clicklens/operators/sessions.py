"""Session engagement: depth, duration, bounces and their ratios.

A session is the set of hits sharing an ``ssid`` (compared as exact text,
whatever visitors share it). Per session:

* ``hits``: number of hits (one per ``seq``);
* ``depth``: distinct page names (``urlname``), a NULL name counting as one;
* ``duration_ms``: latest minus earliest ``sstime``;
* a bounce is a session of exactly one hit.

The ratios over a set of sessions are ``br`` = bounces / sessions,
``avgtime`` = sum of durations / sessions and ``avgdeep`` = sum of depths /
sessions, NULL when there are no sessions. Integers are summed and divided
once as DOUBLE.

Plans are one per-session aggregate feeding one per-window aggregate. The
distinct page count is planned by Spark as a two-stage distinct
aggregation, so a hot session never sends all its rows to one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.time import HOUR_MS, in_calendar, ms_to_timestamp, time_between, utc_date, utc_floor
from clicklens.sources.tables import one_per_seq

WINDOW_MS = 5 * HOUR_MS


def _depth() -> Column:
    return F.count_distinct("urlname") + F.max(F.col("urlname").isNull().cast("int"))


def session_stats(hits: DataFrame, by: tuple = (), hit_id: str = "seq", count_hits: bool = False) -> DataFrame:
    """One row per ``(*by, ssid)``: ``depth, first_ms, last_ms,
    duration_ms`` and ``one_hit``, true iff all the session's rows carry
    the same ``hit_id``. Copies of a hit share its id and time, so none of
    these needs the input de-duplicated. ``count_hits`` adds ``hits``, the
    number of rows, which needs one row per hit."""
    aggs = [
        _depth().alias("depth"),
        F.min("sstime").alias("first_ms"),
        F.max("sstime").alias("last_ms"),
        (F.min(hit_id) == F.max(hit_id)).alias("one_hit"),
    ]
    if count_hits:
        aggs.append(F.count(F.lit(1)).alias("hits"))
    return hits.groupBy(*by, "ssid").agg(*aggs).withColumn("duration_ms", time_between(F.col("first_ms"), F.col("last_ms")))


def session_summary(hits: DataFrame) -> DataFrame:
    """Per session: ``ssid, hits, depth, first_ms, last_ms, duration_ms,
    bounce``."""
    hits1 = one_per_seq(hits.select("seq", "ssid", "urlname", "sstime"))
    return session_stats(hits1, count_hits=True).select(
        "ssid", "hits", "depth", "first_ms", "last_ms", "duration_ms",
        (F.col("hits") == 1).alias("bounce"),
    )


def extremes(first: str = "first_seq", last: str = "last_seq", low: str = "first_ms", high: str = "last_ms") -> tuple[Column, ...]:
    """Smallest and largest ``seq`` and hit time, from hits or from such extremes."""
    return F.min(first).alias("first_seq"), F.max(last).alias("last_seq"), F.min(low).alias("first_ms"), F.max(high).alias("last_ms")


def sessions_of_pages(pages: DataFrame, by: str) -> DataFrame:
    """Per-session stats from one row of :func:`extremes` per ``by``, session and page."""
    sessions = pages.groupBy(by, "ssid").agg(F.count(F.lit(1)).alias("depth"), *extremes())
    duration = time_between(F.col("first_ms"), F.col("last_ms"))
    return sessions.select(by, "ssid", "depth", (F.col("first_seq") == F.col("last_seq")).alias("one_hit"), duration.alias("duration_ms"))


def engagement_ratios(sessions: DataFrame, by: tuple = ()) -> DataFrame:
    """``sessions, br, avgtime, avgdeep`` from per-session stats, per
    ``by`` (one global row when ``by`` is empty, also with no input)."""
    n = F.count(F.lit(1))
    aggs = [
        n.alias("sessions"),
        F.try_divide(F.sum(F.col("one_hit").cast("long")), n).cast("double").alias("br"),
        # Wrong clocks make durations whose sum no BIGINT holds.
        F.try_divide(F.sum(F.col("duration_ms").cast("decimal(20,0)")).cast("double"), n).alias("avgtime"),
        F.try_divide(F.sum("depth"), n).cast("double").alias("avgdeep"),
    ]
    if by:
        return sessions.groupBy(*by).agg(*aggs)
    return sessions.agg(*aggs)


def trailing_window(hits: DataFrame, as_of_ms: int, window_ms: int = WINDOW_MS) -> DataFrame:
    """Hits with ``as_of - window <= sstime < as_of``. The bounds are
    literals, so they reach the Parquet scan; on a store partitioned by
    ``dt`` the date bounds prune partitions as well."""
    lo = as_of_ms - window_ms
    cond = (F.col("sstime") >= F.lit(lo)) & (F.col("sstime") < F.lit(as_of_ms))
    if "dt" in hits.columns:
        cond = cond & F.col("dt").between(
            utc_date(F.lit(lo)), utc_date(F.lit(as_of_ms - 1))
        )
    return hits.where(cond)


def engagement_at(hits: DataFrame, as_of_ms: int, window_ms: int = WINDOW_MS) -> DataFrame:
    """One row ``stime, sessions, br, avgtime, avgdeep`` over the hits of
    the window before ``as_of_ms``; sessions are clipped to the window. An
    empty window gives ``sessions = 0`` and NULL ratios."""
    cols = ["seq", "ssid", "urlname", "sstime"]
    keep = cols + (["dt"] if "dt" in hits.columns else [])
    window = trailing_window(hits.select(*keep), as_of_ms, window_ms).select(*cols)
    stats = session_stats(window)
    return engagement_ratios(stats).select(
        ms_to_timestamp(F.lit(as_of_ms)).alias("stime"), "sessions", "br", "avgtime", "avgdeep"
    )


def engagement_series(hits: DataFrame, window_ms: int = WINDOW_MS, every_ms: int = HOUR_MS) -> DataFrame:
    """The windowed engagement for every run time ``T`` on the ``every_ms``
    grid at once: window ``[T - window_ms, T)``. Each hit is expanded to
    the ``window_ms / every_ms`` run times whose window holds it, then
    aggregated per ``(T, ssid)`` and per ``T``. Run times whose window holds
    no hit give no row; nor do hits at times that no TIMESTAMP can hold."""
    if window_ms % every_ms:
        raise ValueError("window_ms must be a multiple of every_ms")
    steps = window_ms // every_ms
    hits1 = hits.select("seq", "ssid", "urlname", "sstime")
    base = utc_floor(in_calendar(F.col("sstime")), every_ms)
    run_times = F.sequence(base + F.lit(every_ms), base + F.lit(steps * every_ms), F.lit(every_ms).cast("long"))
    expanded = hits1.select("seq", "ssid", "urlname", "sstime", F.explode(run_times).alias("_t"))
    stats = session_stats(expanded, by=("_t",))
    return engagement_ratios(stats, by=("_t",)).select(
        ms_to_timestamp(F.col("_t")).alias("stime"), "sessions", "br", "avgtime", "avgdeep"
    )


def daily_engagement(hits: DataFrame) -> DataFrame:
    """Engagement per UTC day, sessions split at midnight."""
    hits1 = hits.select("seq", "ssid", "urlname", "sstime")
    by_day = hits1.withColumn("day", utc_date(F.col("sstime")))
    stats = session_stats(by_day, by=("day",))
    return engagement_ratios(stats, by=("day",)).select("day", "sessions", "br", "avgtime", "avgdeep")
