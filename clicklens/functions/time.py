"""Epoch-millisecond time arithmetic.

UTC periods are pure integer arithmetic. Periods in another zone go through
TIMESTAMP_NTZ and ``convert_timezone`` so that the result never depends on
the session time zone, and daylight-saving days get their true length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
HALF_DAY_MS = 12 * HOUR_MS
DAY_MS = 24 * HOUR_MS


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


#: First and last epoch ms that a TIMESTAMP (microseconds in 64 bits) can hold.
_CALENDAR = (-9_223_372_036_854_775, 9_223_372_036_854_775)


def in_calendar(ms: Column) -> Column:
    """``ms``, or NULL where no TIMESTAMP can hold it: a client may
    send nanoseconds, and such a hit has no date but is kept."""
    return F.when(ms.between(*map(F.lit, _CALENDAR)), ms)


#: The smallest and the largest BIGINT. A client's clock can send either as a hit time.
EARLIEST_MS, LATEST_MS = -(1 << 63), (1 << 63) - 1


def utc_floor(ms: Column, unit_ms: int) -> Column:
    """Start of the ``unit_ms``-long UTC period holding ``ms`` (floor, also
    for times before 1970). The first period starts with the smallest BIGINT."""
    start = F.try_subtract(ms, F.pmod(ms, F.lit(unit_ms)))
    return F.coalesce(start, F.when(ms.isNotNull(), F.lit(EARLIEST_MS)))


def time_between(earlier: Column, later: Column) -> Column:
    """``later - earlier``, or the nearest BIGINT if that is out of range."""
    far = F.when(later > earlier, F.lit(LATEST_MS)).when(later < earlier, F.lit(EARLIEST_MS))
    return F.coalesce(F.try_subtract(later, earlier), far)


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-ms time."""
    return F.date_from_unix_date((utc_floor(in_calendar(ms), DAY_MS) / F.lit(DAY_MS)).cast("int"))


def ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(in_calendar(ms))


def timestamp_to_ms(ts: Column) -> Column:
    """Whole epoch milliseconds of a TIMESTAMP (microseconds truncated)."""
    return F.unix_millis(ts)


def _local_wall(ms: Column, zone: str) -> Column:
    utc_wall = F.timestamp_add("MILLISECOND", in_calendar(ms), _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def _wall_to_ms(wall: Column, zone: str) -> Column:
    utc_wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), wall)
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), utc_wall)


def zone_day_start(ms: Column, zone: str) -> Column:
    """Epoch ms of local midnight, in ``zone``, of the day holding ``ms``."""
    if zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc_floor(ms, DAY_MS)
    midnight = F.to_date(_local_wall(ms, zone)).cast("timestamp_ntz")
    return _wall_to_ms(midnight, zone)


def zone_half_start(ms: Column, zone: str) -> Column:
    """Epoch ms of local midnight or local noon, whichever last precedes
    ``ms`` in ``zone``: the half-day period the legacy counters reset on."""
    if zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc_floor(ms, HALF_DAY_MS)
    wall = _local_wall(ms, zone)
    midnight = F.to_date(wall).cast("timestamp_ntz")
    noon = F.timestamp_add("HOUR", F.lit(12), midnight)
    return F.when(wall < noon, _wall_to_ms(midnight, zone)).otherwise(_wall_to_ms(noon, zone))


def period_start(ms: Column, period: str = "day", zone: str = "UTC") -> Column:
    """Start of the period in which visitor and visit counts are unique:
    ``period`` is ``"day"`` or ``"half_day"`` (resets at midnight and noon)."""
    if period == "day":
        return zone_day_start(ms, zone)
    if period == "half_day":
        return zone_half_start(ms, zone)
    raise ValueError(f"unknown period {period!r}; use 'day' or 'half_day'")
