"""Compact first-seen state and flagging of new hits against it.

The state holds one row per ``(kind, key, period_start)``: the smallest
``sstime`` and ``seq`` of the key's hits and their number. Incremental and
streaming jobs look new hits up in it with one equi-join per batch instead
of re-reading the whole history, and fold each batch back in with a
``min``/``sum`` aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.operators.flags import (
    EVER_KINDS,
    KEY_COLS,
    PERIOD_KINDS,
    _first_by_key,
    key_rows,
    per_hit,
)
from clicklens.operators.scan import prefix_extreme
from clicklens.sources.tables import one_per_seq

SEEN_COLUMNS = KEY_COLS + ["first_sstime", "first_seq", "hits"]


def build_seen_keys(hits: DataFrame, period: str = "day", zone: str = "UTC") -> DataFrame:
    """First-seen state of ``hits`` (one hit per ``seq``): kinds ``uv``
    (visitor per period), ``vv`` (session per period), ``newcust`` (visitor)
    and ``newip`` (client IP)."""
    hits1 = one_per_seq(hits.select("seq", "uvid", "ssid", "cip", "sstime"))
    return key_rows(hits1, period, zone).groupBy(*KEY_COLS).agg(
        F.min("sstime").alias("first_sstime"),
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("hits"),
    )


def merge_seen(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert ``delta`` into ``state``: new keys are added, known keys keep
    the smaller first time and ``seq`` and add their hits."""
    return (
        state.select(*SEEN_COLUMNS)
        .unionByName(delta.select(*SEEN_COLUMNS))
        .groupBy(*KEY_COLS)
        .agg(
            F.min("first_sstime").alias("first_sstime"),
            F.min("first_seq").alias("first_seq"),
            F.sum("hits").alias("hits"),
        )
    )


def same_key(left: DataFrame, right: DataFrame):
    """Join condition of equal keys; a missing period equals a missing period."""
    return (
        (left["kind"] == right["kind"])
        & (left["key"] == right["key"])
        & left["period_start"].eqNullSafe(right["period_start"])
    )


def _unseen(first: DataFrame, seen: DataFrame) -> DataFrame:
    s = seen.select(*KEY_COLS)
    return first.join(s, same_key(first, s), "left_anti")


def incremental_flags(
    new_hits: DataFrame,
    seen: DataFrame,
    rule: str = "first_arrival",
    period: str = "day",
    zone: str = "UTC",
    blocks: int = None,
) -> DataFrame:
    """Traffic rows for ``new_hits`` (rows sharing a ``seq`` are one hit)
    given the state ``seen`` of every earlier hit (one row per key, or
    several per key as in a log of per-batch deltas). Every new ``seq`` must
    exceed every ``seq`` behind ``seen``; ``seen`` must be built with the
    same period.

    ``first_arrival``: a key scores on its smallest new ``seq`` unless the
    state holds it. ``strict_prior``: ``uv``/``vv`` score unless the state or
    an earlier new hit of the key and period has a strictly smaller time;
    ``newcust``/``newip`` as for ``first_arrival``.

    The state is joined on the distinct keys of the batch, after the
    batch's own ``min`` per key, so a hot key meets the state once."""
    rows = key_rows(new_hits.select("seq", "uvid", "ssid", "cip", "sstime"), period, zone, with_hits=True)
    hit_rows = _first_by_key(rows.where(F.col("kind") == "pv"), "first_arrival")
    keyed = rows.where(F.col("kind") != "pv")
    if rule == "first_arrival":
        first = keyed.groupBy(*KEY_COLS).agg(F.min(F.struct("seq", "sstime")).alias("_f"))
        winners = _unseen(first, seen).select("kind", "_f.seq", "_f.sstime")
    elif rule == "strict_prior":
        ever = keyed.where(F.col("kind").isin(*EVER_KINDS)).groupBy(*KEY_COLS).agg(
            F.min(F.struct("seq", "sstime")).alias("_f")
        )
        ever_winners = _unseen(ever, seen).select("kind", "_f.seq", "_f.sstime")
        periodic = keyed.where(F.col("kind").isin(*PERIOD_KINDS))
        known = seen.where(F.col("kind").isin(*PERIOD_KINDS)).select(*KEY_COLS, "first_sstime")
        batch_keys = periodic.select(*KEY_COLS).distinct()
        bounds = (
            batch_keys.join(known, KEY_COLS, "inner")
            .groupBy(*KEY_COLS)
            .agg(F.min("first_sstime").alias("_seen_min"))
        )
        periodic = periodic.join(bounds, KEY_COLS, "left")
        scanned = prefix_extreme(
            periodic, KEY_COLS, "seq", F.col("sstime"), "min", inclusive=False, out="_prev", blocks=blocks
        )
        bound = F.least(F.col("_prev"), F.col("_seen_min"))
        scored = F.coalesce(F.col("sstime") <= bound, F.lit(True))
        winners = ever_winners.unionByName(scanned.where(scored).select("kind", "seq", "sstime"))
    else:
        raise ValueError(f"incremental flags support first_arrival and strict_prior, not {rule!r}")
    return per_hit(hit_rows.unionByName(winners))
