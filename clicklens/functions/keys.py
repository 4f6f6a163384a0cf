"""Row keys of the wide-column hit layout."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def suffix_of(seq: Column) -> Column:
    """A 0-99 suffix per hit. The legacy writer drew it at random; taking it
    from the arrival ordinal makes reruns write the same keys."""
    return F.pmod(seq, F.lit(100))


def row_key(sstime: Column, uvid: Column, ssid: Column, seq: Column) -> Column:
    """Time-first row key ``<sstime>_<uvid>_<ssid>_<suffix>``; sorting keys
    sorts hits by time (for 13-digit times). NULL if a part is NULL."""
    sep = F.lit("_")
    return F.concat(
        sstime.cast("string"), sep, uvid, sep, ssid, sep, suffix_of(seq).cast("string")
    )
