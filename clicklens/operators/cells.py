"""Codec between typed hits and the legacy wide-column layout.

In the legacy store each hit is one row key ``<sstime>_<uvid>_<ssid>_<nn>``
holding seven cells under family ``cf1``: ``url``, ``urlname``, ``uvId``,
``ssid``, ``sscount``, ``sstime`` and ``cip``. Writing a key again adds a
newer version of each cell; readers see the newest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.keys import row_key
from clicklens.functions.text import parse_int, parse_long
from clicklens.sources.tables import one_per_seq

FAMILY = "cf1"
# Cell qualifiers of a hit row, and the hit column each one holds.
QUALIFIERS = ["url", "urlname", "uvId", "ssid", "sscount", "sstime", "cip"]
QUALIFIER_COLUMN = {
    "url": "url",
    "urlname": "urlname",
    "uvId": "uvid",
    "ssid": "ssid",
    "sscount": "sscount",
    "sstime": "sstime",
    "cip": "cip",
}


def hit_row_keys(hits: DataFrame) -> DataFrame:
    """``seq, row_key`` for every hit (one per ``seq``)."""
    hits1 = one_per_seq(hits.select("seq", "sstime", "uvid", "ssid"))
    return hits1.select("seq", row_key(F.col("sstime"), F.col("uvid"), F.col("ssid"), F.col("seq")).alias("row_key"))


def hits_to_cells(hits: DataFrame) -> DataFrame:
    """Seven cells per hit (one per non-NULL column), version = ``seq``."""
    hits1 = one_per_seq(hits.select("seq", "url", "urlname", "uvid", "ssid", "sscount", "sstime", "cip"))
    keyed = hits1.withColumn("row_key", row_key(F.col("sstime"), F.col("uvid"), F.col("ssid"), F.col("seq")))
    cells = F.array(
        *[
            F.struct(F.lit(q).alias("qualifier"), F.col(c).cast("string").alias("value"))
            for q, c in QUALIFIER_COLUMN.items()
        ]
    )
    return (
        keyed.select("row_key", "seq", F.inline(cells))
        .where(F.col("value").isNotNull())
        .select("row_key", F.lit(FAMILY).alias("family"), "qualifier", "value", F.col("seq").alias("version"))
    )


def cells_to_hits(cells: DataFrame) -> DataFrame:
    """One hit per row key from its newest cells. ``sstime`` and
    ``sscount`` are parsed as integers (NULL when not valid); an
    ``sscount`` equal to the ``sstime`` text is the legacy writer's fault
    (it stored the time there) and gives NULL. ``written_ms`` is the
    highest version among the key's cells."""
    own = cells.where(F.col("family") == FAMILY)

    def newest(q: str):
        mine = F.col("qualifier") == q
        return F.max_by(F.when(mine, F.col("value")), F.when(mine, F.col("version"))).alias(f"_{q}")

    # One aggregation per row key: max_by skips rows whose version is NULL,
    # i.e. the cells of other qualifiers.
    wide = own.groupBy("row_key").agg(*[newest(q) for q in QUALIFIERS], F.max("version").alias("written_ms"))
    sstime = parse_long(F.col("_sstime"))
    sscount = F.when(~F.col("_sscount").eqNullSafe(F.col("_sstime")), parse_int(F.col("_sscount")))
    return wide.select(
        "row_key",
        F.col("_url").alias("url"),
        F.col("_urlname").alias("urlname"),
        F.col("_uvId").alias("uvid"),
        F.col("_ssid").alias("ssid"),
        sscount.alias("sscount"),
        sstime.alias("sstime"),
        F.col("_cip").alias("cip"),
        "written_ms",
    )


def overwritten_row_keys(cells: DataFrame) -> DataFrame:
    """Row keys where some cell has more than one version: ``versions``
    distinct versions, ``hidden_cells`` cells not newest for their
    ``(family, qualifier)``."""
    per_cell = cells.groupBy("row_key", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("version").alias("_nv")
    )
    flagged = per_cell.groupBy("row_key").agg(
        F.max("_nv").alias("_maxv"),
        F.sum(F.col("_n") - 1).alias("hidden_cells"),
    ).where(F.col("_maxv") > 1)
    versions = cells.groupBy("row_key").agg(F.count_distinct("version").alias("versions"))
    return flagged.join(versions, "row_key").select("row_key", "versions", "hidden_cells")


def incomplete_rows(cells: DataFrame) -> DataFrame:
    """Row keys lacking some of the seven qualifiers of family ``cf1``:
    ``missing`` lists the absent ones in text order."""
    expected = F.array_sort(F.array(*[F.lit(q) for q in QUALIFIERS]))
    present = cells.groupBy("row_key").agg(
        F.collect_set(F.when(F.col("family") == FAMILY, F.col("qualifier"))).alias("_have")
    )
    missing = F.array_sort(F.array_except(expected, F.col("_have")))
    return present.select("row_key", missing.alias("missing")).where(F.size("missing") > 0)
