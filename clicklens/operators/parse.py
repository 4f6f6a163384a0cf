"""Parse pipe-delimited click-log lines into typed hits.

A line has at least 16 ``|``-separated fields (trailing empty fields do not
count): 0 url, 1 page name, 2-12 client fields no job uses, 13 visitor id,
14 the session token ``<ssid>_<sscount>_<sstime>``, 15 client IP. Further
fields and token parts are ignored. Text is kept exactly as sent.

Malformed lines are not errors: :func:`audit_log_lines` names the first
failing test so a job can quarantine the line and go on.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.text import digits_exactly, parse_int, parse_long
from clicklens.functions.time import utc_date
from clicklens.sources.tables import one_per_seq

MIN_FIELDS = 16
MIN_TOKEN_PARTS = 3

# Reject reasons, in the order the tests run.
TOO_FEW_FIELDS = "too_few_fields"
BAD_SESSION_TOKEN = "bad_session_token"
BAD_TIME = "bad_time"




def _has_nonempty_from(items: Column, index: int) -> Column:
    """True iff some element at zero-based ``index`` or later is non-empty.
    Splitting keeps trailing empty items, and dropping them leaves at least
    ``index + 1`` items exactly when this holds, so counts never need a
    second pass over the text."""
    return F.coalesce(F.array_join(F.slice(items, F.lit(index + 1), F.size(items)), "") != F.lit(""), F.lit(False))


def dissect(line: Column) -> dict:
    """The typed pieces of one line as column expressions (no filtering).

    The line is split once; fields 0-15 of a line with at least 16 fields
    are the same whether or not trailing empty fields are dropped, so the
    raw split is indexed directly. The same holds for the token parts."""
    fields = F.split(line, r"\|", -1)
    token = F.get(fields, 14)
    parts = F.split(token, "_", -1)
    time_text = F.get(parts, 2)
    sstime = parse_long(time_text)
    reason = (
        F.when(~_has_nonempty_from(fields, MIN_FIELDS - 1), F.lit(TOO_FEW_FIELDS))
        .when(~_has_nonempty_from(parts, MIN_TOKEN_PARTS - 1), F.lit(BAD_SESSION_TOKEN))
        .when(sstime.isNull(), F.lit(BAD_TIME))
    )
    return {
        "enough_fields": _has_nonempty_from(fields, MIN_FIELDS - 1),
        "token": token,
        "reject_reason": reason,
        "url": F.get(fields, 0),
        "urlname": F.get(fields, 1),
        "uvid": F.get(fields, 13),
        "ssid": F.when(_has_nonempty_from(parts, 0), F.get(parts, 0)),
        "sscount": parse_int(F.get(parts, 1)),
        "time_text": time_text,
        "sstime": sstime,
        "cip": F.get(fields, 15),
    }


def audit_log_lines(lines: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per message (distinct ``seq``) with ``reject_reason`` (NULL
    when accepted) and ``id_shape_ok``: for accepted lines, whether visitor,
    session and time are 20, 10 and 13 ASCII digits as the producer
    promises. Extra input columns (``received_at``...) are carried along.
    ``dedup=False`` skips the ``seq`` de-duplication for input that is
    already one row per message (a de-duplicated stream)."""
    d = dissect(F.col("line"))
    shape = (
        digits_exactly(d["uvid"], 20)
        & digits_exactly(d["ssid"], 10)
        & digits_exactly(d["time_text"], 13)
    )
    msgs = one_per_seq(lines) if dedup else lines
    return (
        msgs.withColumn("reject_reason", d["reject_reason"])
        .withColumn("id_shape_ok", F.when(F.col("reject_reason").isNull(), shape))
    )


def parse_log_lines(lines: DataFrame, keep: tuple = (), dedup: bool = True) -> DataFrame:
    """Accepted messages as typed hits, one row per ``seq``:
    ``seq, url, urlname, uvid, ssid, sscount, sstime, cip`` plus any
    columns named in ``keep`` (e.g. ``received_at``). The split happens
    before the de-duplication shuffle, so only the narrow typed row moves."""
    d = dissect(F.col("line"))
    cols = [F.col("seq")] + [F.col(c) for c in keep] + [
        d["url"].alias("url"),
        d["urlname"].alias("urlname"),
        d["uvid"].alias("uvid"),
        d["ssid"].alias("ssid"),
        d["sscount"].alias("sscount"),
        d["sstime"].alias("sstime"),
        d["cip"].alias("cip"),
    ]
    parsed = lines.where(d["reject_reason"].isNull()).select(*cols)
    return one_per_seq(parsed) if dedup else parsed


def parse_log_lines_no_dedup(lines: DataFrame) -> DataFrame:
    """Accepted messages as typed hits, copies of a message left in. For
    consumers that do not care about copies (distinct-count sketches), this
    saves the shuffle on ``seq``."""
    d = dissect(F.col("line"))
    return lines.where(d["reject_reason"].isNull()).select(
        "seq", d["uvid"].alias("uvid"), d["ssid"].alias("ssid"), d["cip"].alias("cip"),
        d["urlname"].alias("urlname"), d["sstime"].alias("sstime"),
    )


def split_session_token(lines: DataFrame) -> DataFrame:
    """For messages with at least 16 fields: the raw session token (field
    14) and its parts ``ssid``, ``sscount`` (INT) and ``sstime`` (BIGINT),
    each NULL when missing or not a valid integer."""
    d = dissect(F.col("line"))
    out = lines.where(d["enough_fields"]).select(
        "seq",
        d["token"].alias("token"),
        d["ssid"].alias("ssid"),
        d["sscount"].alias("sscount"),
        d["sstime"].alias("sstime"),
    )
    return one_per_seq(out)


def with_day(hits: DataFrame, name: str = "dt") -> DataFrame:
    """Add the UTC date of ``sstime``, the store's partition column."""
    return hits.withColumn(name, utc_date(F.col("sstime")))
