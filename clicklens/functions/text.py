"""Text helpers that mirror how the click-log producer encodes fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_long(col: Column) -> Column:
    """Text to BIGINT when it is an optional sign and ASCII digits that fit,
    else NULL. Spaces, letters and non-ASCII digits give NULL (a bare
    ``try_cast`` would trim spaces and accept them)."""
    return F.when(col.rlike(r"^[+-]?[0-9]+\z"), col.try_cast("bigint"))


def parse_int(col: Column) -> Column:
    """As :func:`parse_long`, for INT."""
    return F.when(col.rlike(r"^[+-]?[0-9]+\z"), col.try_cast("int"))


def digits_exactly(col: Column, n: int) -> Column:
    """True iff ``col`` is exactly ``n`` ASCII digits."""
    return F.coalesce(col.rlike(r"^[0-9]{%d}\z" % n), F.lit(False))
