"""Reports over hits, raw messages and the counter sink."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.time import HOUR_MS, in_calendar, ms_to_timestamp, time_between, timestamp_to_ms, utc_date, utc_floor
from clicklens.schemas import COUNTERS
from clicklens.sources.tables import one_per_seq

# Relative standard deviation asked of the HyperLogLog++ sketches: about
# 1% keeps estimates well inside 5% while staying a few KB per group.
APPROX_RSD = 0.01


def traffic_report(traffic: DataFrame, grain: str = "day") -> DataFrame:
    """Sum the five counters of a traffic table (``date`` plus counters)
    per UTC ``day`` (DATE) or ``hour`` (``hour_start`` TIMESTAMP). Every
    row counts; the partial sums are combined map-side."""
    ms = timestamp_to_ms(F.col("date"))
    if grain == "day":
        key = utc_date(ms).alias("day")
    elif grain == "hour":
        key = ms_to_timestamp(utc_floor(ms, HOUR_MS)).alias("hour_start")
    else:
        raise ValueError(f"grain must be 'day' or 'hour', not {grain!r}")
    return traffic.groupBy(key).agg(*[F.sum(F.col(c).cast("long")).alias(c) for c in COUNTERS])


def daily_distinct_counts(hits: DataFrame) -> DataFrame:
    """Per UTC day of ``sstime``: hits and exact distinct visitors,
    sessions, IPs and pages (exact text)."""
    hits1 = one_per_seq(hits.select("seq", "uvid", "ssid", "cip", "urlname", "sstime"))
    return hits1.groupBy(utc_date(F.col("sstime")).alias("day")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("uvid").alias("visitors"),
        F.count_distinct("ssid").alias("sessions"),
        F.count_distinct("cip").alias("ips"),
        F.count_distinct("urlname").alias("pages"),
    )


def approx_daily_distinct_counts(hits: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimates of distinct visitors, sessions
    and IPs. No de-duplication shuffle is needed (copies do not change a
    distinct count), and the sketches merge map-side, so the cost is one
    small shuffle of sketches whatever the data size."""
    return hits.groupBy(utc_date(F.col("sstime")).alias("day")).agg(
        F.approx_count_distinct("uvid", rsd).alias("visitors"),
        F.approx_count_distinct("ssid", rsd).alias("sessions"),
        F.approx_count_distinct("cip", rsd).alias("ips"),
    )


def approx_hourly_sessions(hits: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per UTC hour of ``sstime``: estimated distinct sessions."""
    hour = ms_to_timestamp(utc_floor(F.col("sstime"), HOUR_MS)).alias("hour_start")
    return hits.groupBy(hour).agg(F.approx_count_distinct("ssid", rsd).alias("sessions"))


def hourly_traffic(hits: DataFrame) -> DataFrame:
    """The counters of :func:`daily_traffic` in the UTC hour (``hour_start``)
    of the hit that earns them, so that the hours of a day add up to it."""
    hour = ms_to_timestamp(utc_floor(in_calendar(F.col("sstime")), HOUR_MS))
    return _traffic_by(hits, hour.alias("hour_start"), "hour_start")


def daily_traffic(hits: DataFrame) -> DataFrame:
    """Per UTC day: ``pv`` hits, ``uv``/``vv`` distinct visitors and
    sessions, and ``newcust``/``newip`` the visitors and IPs whose first
    hit overall, by ``(sstime, seq)``, falls on that day.

    One pass: every hit is stacked into its visitor-day, session-day,
    visitor, IP and hit rows; one ``min`` per key (partially aggregated,
    so copies and hot keys collapse map-side) gives each key's first hit,
    and a count per day of those firsts gives all five columns."""
    return _traffic_by(hits, utc_date(F.col("sstime")).alias("day"), "day")


def _traffic_by(hits: DataFrame, period: Column, name: str) -> DataFrame:
    from clicklens.operators.flags import first_seqs, key_rows

    rows = key_rows(hits.select("seq", "uvid", "ssid", "cip", "sstime"), "day", "UTC", with_hits=True)
    firsts = first_seqs(rows, "event_time")
    counts = firsts.groupBy(period).agg(
        *[F.count_if(F.col("kind") == k).alias(c) for k, c in
          (("pv", "pv"), ("uv", "uv"), ("vv", "vv"), ("newip", "newip"), ("newcust", "newcust"))]
    )
    return counts.select(name, "pv", "uv", "vv", "newip", "newcust")


def late_hit_profile(hits: DataFrame, late_after_ms: int = HOUR_MS) -> DataFrame:
    """Per UTC arrival day: accepted hits, hits later than
    ``late_after_ms``, hits from clocks ahead (negative lateness) and the
    largest lateness in ms. ``hits`` carries ``received_at``."""
    lateness = time_between(F.col("sstime"), timestamp_to_ms(F.col("received_at")))
    return (
        one_per_seq(hits.select("seq", "received_at", "sstime"))
        .withColumn("_late", lateness)
        .groupBy(utc_date(timestamp_to_ms(F.col("received_at"))).alias("arrival_day"))
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_if(F.col("_late") > late_after_ms).alias("late_hits"),
            F.count_if(F.col("_late") < 0).alias("early_hits"),
            F.max("_late").alias("max_lateness_ms"),
        )
    )


def duplicate_delivery_report(lines: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows, messages (distinct ``seq``), replayed rows
    and double-sends (messages whose line repeats the line of a smaller
    ``seq``).

    Every message but the first of its line text is a double-send, so a
    day's double-sends are its messages minus the first occurrences that
    arrived that day. Both are aggregations (``min`` per line text is
    combined map-side), so a line repeated by a large share of the feed,
    such as the empty line, never gathers in one task."""
    arrival = utc_date(timestamp_to_ms(F.col("received_at")))
    per_day = lines.groupBy(arrival.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("seq").alias("messages")
    )
    first_of_line = lines.groupBy("line").agg(F.min(F.struct("seq", "received_at")).alias("_f"))
    firsts = first_of_line.groupBy(
        utc_date(timestamp_to_ms(F.col("_f.received_at"))).alias("arrival_day")
    ).agg(F.count(F.lit(1)).alias("_firsts"))
    return per_day.join(firsts, "arrival_day", "left").select(
        "arrival_day",
        "rows",
        "messages",
        (F.col("rows") - F.col("messages")).alias("replayed_rows"),
        (F.col("messages") - F.coalesce("_firsts", F.lit(0))).alias("double_sends"),
    )


def reject_summary(audited: DataFrame) -> DataFrame:
    """Per UTC arrival day and reason: number of rejected messages."""
    return (
        audited.where(F.col("reject_reason").isNotNull())
        .groupBy(utc_date(timestamp_to_ms(F.col("received_at"))).alias("arrival_day"), "reject_reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


#: Days that tell what an hour of the day usually brings.
USUAL_DAYS = 7


def feed_alerts(lines: DataFrame) -> DataFrame:
    """UTC hours in which the feed delivered less than half or more than twice the usual
    number of messages: the median of the same hour on the seven days before, silent hours
    included. The first seven days are not judged."""
    hour = F.date_trunc("hour", "received_at").alias("hour_start")
    counts = lines.where("received_at is not null").groupBy(hour).agg(F.count_distinct("seq").alias("messages"))
    span = counts.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).where(f"first + interval {USUAL_DAYS} days <= last")
    judged = span.select(F.explode(F.expr(f"sequence(first + interval {USUAL_DAYS} days, last, interval 1 hour)")).alias("hour_start"))
    days = F.explode(F.sequence(F.lit(1), F.lit(USUAL_DAYS))).alias("days")
    earlier = counts.select("hour_start", "messages", days).select(F.expr("hour_start + make_dt_interval(days)").alias("hour_start"), "messages")
    earlier = earlier.groupBy("hour_start").agg(F.collect_list("messages").alias("counts"))
    silent = F.array_repeat(F.lit(0).cast("long"), USUAL_DAYS - F.coalesce(F.size("counts"), F.lit(0)))
    usual = F.sort_array(F.concat(F.coalesce("counts", F.array().cast("array<long>")), silent))[USUAL_DAYS // 2]
    found = judged.join(counts, "hour_start", "left").join(earlier, "hour_start", "left").select(
        "hour_start", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"), usual.alias("usual")
    )
    alert = F.when(2 * F.col("messages") < F.col("usual"), "low").when(F.col("messages") > 2 * F.col("usual"), "high")
    return found.withColumn("alert", alert).where("alert is not null")
