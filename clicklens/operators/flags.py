"""First-seen flags: page view, unique visitor, visit, new IP, new customer.

Every hit gets five 0/1 counters:

* ``pv`` is always 1;
* ``uv`` is 1 for the first hit of a visitor (``uvid``) in a period;
* ``vv`` is 1 for the first hit of a session (``ssid``) in a period, so a
  session crossing a period boundary counts in both;
* ``newcust`` is 1 for the first hit of a visitor ever;
* ``newip`` is 1 for the first hit from a client IP ever, whoever sent it.

Which hit is "first" depends on the rule:

``event_time``
    smallest ``(sstime, seq)``: the batch default; flags sum to exact
    distinct counts.
``first_arrival``
    smallest ``seq``: what a stream can keep; also sums to distinct counts.
``strict_prior``
    the legacy counters: a hit scores ``uv``/``vv`` unless a hit of smaller
    ``seq`` with the same key has a strictly smaller ``sstime`` in the same
    period; ``newcust``/``newip`` go to the smallest ``seq``. Hits of one
    millisecond and late hits can score again.

Plan shape: each hit is stacked into its four ``(kind, key, period_start)``
rows plus one ``pv`` row keyed by its own ``seq``. One ``min`` per key is a
partially aggregated shuffle, so a hot visitor collapses map-side instead
of landing in one task, and copies of a hit collapse with it (no separate
de-duplication shuffle). The winners are then grouped by ``seq``: the
``pv`` winner of every hit carries its time and the other kinds set the
0/1 columns, giving one row per hit without joining back to the hits.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions.keys import row_key
from clicklens.functions.text import digits_exactly
from clicklens.functions.time import ms_to_timestamp, period_start
from clicklens.operators.scan import prefix_extreme

KINDS = ("uv", "vv", "newcust", "newip")
PERIOD_KINDS = ("uv", "vv")
EVER_KINDS = ("newcust", "newip")
KEY_COLS = ["kind", "key", "period_start"]
RULES = ("event_time", "first_arrival", "strict_prior")

_KIND_SOURCE = {"uv": "uvid", "vv": "ssid", "newcust": "uvid", "newip": "cip"}


def key_rows(
    hits: DataFrame, period: str = "day", zone: str = "UTC", extra: tuple = (), with_hits: bool = False
) -> DataFrame:
    """Stack each hit into its four ``(kind, key, period_start)`` rows with
    ``seq`` and ``sstime`` (plus ``extra`` columns). ``period_start`` is
    NULL for the kinds that never reset. Rows with a NULL key or time are
    left out: they can never be matched, so they are never flagged. With
    ``with_hits`` a ``pv`` row (empty key, ``period_start = seq``) stands
    for the hit itself."""
    with_p = hits.withColumn("_p", period_start(F.col("sstime"), period, zone))
    none = F.lit(None).cast("bigint")

    def entry(kind: str) -> Column:
        p = F.col("_p") if kind in PERIOD_KINDS else none
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(_KIND_SOURCE[kind]).alias("key"),
            p.alias("period_start"),
        )

    entries = [entry(k) for k in KINDS]
    if with_hits:
        entries.append(
            F.struct(F.lit("pv").alias("kind"), F.lit("").alias("key"), F.col("seq").alias("period_start"))
        )
    stacked = with_p.select("seq", "sstime", *extra, F.inline(F.array(*entries)))
    return stacked.where(F.col("key").isNotNull() & F.col("sstime").isNotNull())


def _first_by_key(rows: DataFrame, rule: str) -> DataFrame:
    """``(kind, seq, sstime)`` of the one first hit of every key."""
    if rule == "event_time":
        first = F.min(F.struct("sstime", "seq"))
        return rows.groupBy(*KEY_COLS).agg(first.alias("_f")).select("kind", "_f.seq", "_f.sstime")
    if rule == "first_arrival":
        first = F.min(F.struct("seq", "sstime"))
        return rows.groupBy(*KEY_COLS).agg(first.alias("_f")).select("kind", "_f.seq", "_f.sstime")
    raise ValueError(rule)


def _strict_periodic(rows: DataFrame, eligible: Column = None, blocks: int = None) -> DataFrame:
    """``(kind, seq, sstime)`` of hits with no earlier-``seq`` hit of the
    same key and period at a strictly smaller time. Only ``eligible``
    earlier hits count (all when None). Copies of a hit share ``seq`` and
    time, so they never hide each other."""
    value = F.col("sstime") if eligible is None else F.when(eligible, F.col("sstime"))
    scanned = prefix_extreme(
        rows, KEY_COLS, "seq", value, how="min", inclusive=False, out="_prev_min", blocks=blocks
    )
    scored = F.coalesce(F.col("sstime") <= F.col("_prev_min"), F.lit(True))
    return scanned.where(scored).select("kind", "seq", "sstime")


def first_seqs(rows: DataFrame, rule: str, blocks: int = None) -> DataFrame:
    """``(kind, seq, sstime)`` of every hit that scores 1 under ``rule``;
    ``pv`` rows always score."""
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}; use one of {RULES}")
    if rule != "strict_prior":
        return _first_by_key(rows, rule)
    once = _first_by_key(rows.where(~F.col("kind").isin(*PERIOD_KINDS)), "first_arrival")
    periodic = _strict_periodic(rows.where(F.col("kind").isin(*PERIOD_KINDS)), blocks=blocks)
    return once.unionByName(periodic)


def per_hit(winners: DataFrame) -> DataFrame:
    """One traffic row per hit from ``(kind, seq, sstime)`` winners that
    include a ``pv`` row for every hit: ``seq, date, pv, uv, vv, newip,
    newcust``."""
    grouped = winners.groupBy("seq").agg(
        F.max(F.when(F.col("kind") == "pv", F.col("sstime"))).alias("_t"),
        *[F.max((F.col("kind") == k).cast("int")).alias(k) for k in KINDS],
    )
    return grouped.where(F.col("_t").isNotNull()).select(
        "seq",
        ms_to_timestamp(F.col("_t")).alias("date"),
        F.lit(1).cast("int").alias("pv"),
        *[F.col(k).cast("int").alias(k) for k in ("uv", "vv", "newip", "newcust")],
    )


def traffic_flags(
    hits: DataFrame,
    rule: str = "event_time",
    period: str = "day",
    zone: str = "UTC",
    blocks: int = None,
) -> DataFrame:
    """Per-hit traffic record under ``rule``, with visitor and visit counts
    reset every ``period`` (``day`` or ``half_day``) in ``zone``. Rows
    sharing a ``seq`` are one hit."""
    rows = key_rows(hits.select("seq", "uvid", "ssid", "cip", "sstime"), period, zone, with_hits=True)
    return per_hit(first_seqs(rows, rule, blocks))


def flag_only(hits: DataFrame, kind: str, rule: str = "event_time", period: str = "day", zone: str = "UTC") -> DataFrame:
    """``seq`` and one 0/1 column ``kind`` (``uv``, ``vv``, ``newcust``,
    ``newip``) for every hit; the single-counter form of
    :func:`traffic_flags`, which stacks only that kind."""
    if kind not in KINDS:
        raise ValueError(kind)
    p = period_start(F.col("sstime"), period, zone) if kind in PERIOD_KINDS else F.lit(None).cast("bigint")
    entries = F.array(
        F.struct(F.lit(kind).alias("kind"), F.col(_KIND_SOURCE[kind]).alias("key"), p.alias("period_start")),
        F.struct(F.lit("pv").alias("kind"), F.lit("").alias("key"), F.col("seq").alias("period_start")),
    )
    rows = hits.select("seq", "sstime", F.inline(entries)).where(
        F.col("key").isNotNull() & F.col("sstime").isNotNull()
    )
    winners = first_seqs(rows, rule)
    return winners.groupBy("seq").agg(
        F.max(F.col("kind") == "pv").alias("_hit"), F.max((F.col("kind") == kind).cast("int")).alias(kind)
    ).where("_hit").select("seq", kind)


# Characters that make an id more than literal text inside a regular
# expression (plus the key separator '_').
_PATTERN_SPECIAL = r"[\\.\[\]{}()*+?^$|_]"


def traffic_flags_legacy_exact(hits: DataFrame, blocks: int = None) -> DataFrame:
    """The legacy counters bit for bit: ``strict_prior`` with half-day UTC
    periods, where an earlier hit only counts for ``uv`` if its row key
    matches ``^[0-9]{13}_<uvid>_[0-9]{10}_[0-9]{1,2}$`` and for ``vv`` if it
    matches ``^[0-9]{13}_[0-9]{20}_<ssid>_[0-9]{1,2}$``, the id pasted in as
    pattern text. For ids that are plain text the match is equality plus
    the shape of the other key parts, so it runs as a keyed scan. Ids with
    pattern characters are looked up by pattern within their period; one
    that is no valid pattern (``a(``) matches nothing."""
    base = hits.select("seq", "uvid", "ssid", "cip", "sstime")
    time13 = digits_exactly(F.col("sstime").cast("string"), 13)
    shaped = base.withColumn("_uv_ok", time13 & digits_exactly(F.col("ssid"), 10)).withColumn(
        "_vv_ok", time13 & digits_exactly(F.col("uvid"), 20)
    )
    rows = key_rows(shaped, "half_day", "UTC", extra=("_uv_ok", "_vv_ok"), with_hits=True)
    once = _first_by_key(rows.where(~F.col("kind").isin(*PERIOD_KINDS)), "first_arrival")

    periodic = rows.where(F.col("kind").isin(*PERIOD_KINDS))
    plain = periodic.where(~F.col("key").rlike(_PATTERN_SPECIAL))
    eligible = F.when(F.col("kind") == "uv", F.col("_uv_ok")).otherwise(F.col("_vv_ok"))
    scored_plain = _strict_periodic(plain, eligible=eligible, blocks=blocks)

    special = periodic.where(F.col("key").rlike(_PATTERN_SPECIAL))
    scored = once.unionByName(scored_plain)
    if not special.isEmpty():
        scored = scored.unionByName(_legacy_pattern_lookup(base, special, blocks))
    return per_hit(scored)


@F.arrow_udf(T.BooleanType())
def _matches(pattern: pa.Array, text: pa.Array) -> pa.Array:
    """Whether each text matches its pattern as a whole; a broken pattern matches nothing."""
    compiled = {}
    for p in pattern.unique().to_pylist():
        try:
            compiled[p] = re.compile(p, re.ASCII).fullmatch
        except re.error:
            compiled[p] = lambda text: None
    return pa.array([compiled[p](t) is not None for p, t in zip(pattern.to_pylist(), text.to_pylist())], pa.bool_())


def _legacy_pattern_lookup(hits1: DataFrame, special: DataFrame, blocks: int = None) -> DataFrame:
    """Exact legacy lookup for ids holding pattern characters: a hit scores
    unless some hit of its period with smaller ``seq`` and strictly smaller
    time has a row key matching the pattern built from the id.

    Patterns are matched once per period and distinct form of a row key, in
    which any 13-digit time is the same. The hits behind a matching form then
    count as earlier hits of the id, in one more block-wise minimum."""
    pattern = F.when(
        F.col("kind") == "uv",
        F.concat(F.lit("[0-9]{13}_"), F.col("key"), F.lit("_[0-9]{10}_[0-9]{1,2}")),
    ).otherwise(F.concat(F.lit("[0-9]{13}_[0-9]{20}_"), F.col("key"), F.lit("_[0-9]{1,2}")))
    probes = special.select(*KEY_COLS, "seq", "sstime").distinct()
    asked = probes.select(*KEY_COLS).distinct().withColumn("pattern", pattern)
    form = F.regexp_replace(row_key(F.col("sstime"), F.col("uvid"), F.col("ssid"), F.col("seq")), r"^[0-9]{13}_", "0" * 13 + "_")
    stored = hits1.select("seq", "sstime", period_start(F.col("sstime"), "half_day", "UTC").alias("period_start"), form.alias("form"))
    stored = stored.where("form is not null").join(asked.select("period_start").distinct(), "period_start", "left_semi")
    forms = stored.select("period_start", "form").distinct()
    found = asked.join(forms, "period_start").where(_matches("pattern", "form")).select(*KEY_COLS, "form")
    earlier = stored.join(found, ["period_start", "form"]).select(*KEY_COLS, "seq", "sstime", F.lit(False).alias("probe"))
    rows = probes.withColumn("probe", F.lit(True)).unionByName(earlier)
    scanned = prefix_extreme(rows, KEY_COLS, "seq", F.when(~F.col("probe"), F.col("sstime")), "min", inclusive=False, out="_before", blocks=blocks)
    return scanned.where(F.col("probe") & F.coalesce(F.col("sstime") <= F.col("_before"), F.lit(True))).select("kind", "seq", "sstime")
