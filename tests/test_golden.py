"""Hand-built hits and lines with known answers: noon and midnight resets,
ties in one millisecond, a late hit, a shared IP, a reload, both edges of
the engagement window, malformed lines and a daylight-saving day."""

import pytest
from pyspark.sql import functions as F

from clicklens.functions.time import zone_day_start, zone_half_start
from clicklens.operators import flags as FL
from clicklens.operators import parse as P
from clicklens.operators import sessions as SE

DAY1 = 1704067200000  # 2024-01-01 00:00 UTC
MIN = 60_000
HOUR = 60 * MIN


def visitor(n):
    return str(n).zfill(20)


def session(n):
    return str(1000000000 + n)


# seq, day, minute of day, visitor, session, page, ip, expected flags
# (uv vv newip newcust) under event_time, first_arrival and strict_prior.
GOLDEN = [
    (1, 1, 9 * 60, 1, 1, "a", 1, "1111", "1111", "1111"),
    (2, 1, 9 * 60 + 1, 1, 1, "b", 1, "0000", "0000", "0000"),
    (3, 1, 9 * 60 + 5, 1, 1, "a", 1, "0000", "0000", "0000"),
    (4, 1, 10 * 60, 2, 2, "a", 1, "0100", "1101", "1101"),
    (5, 1, 11 * 60 + 59, 1, 3, "a", 2, "0110", "0110", "0110"),
    (6, 1, 12 * 60 + 1, 1, 3, "a", 2, "0000", "0000", "1100"),
    (7, 1, 13 * 60, 3, 4, "a", 3, "1111", "1111", "1111"),
    (8, 1, 13 * 60, 3, 4, "b", 3, "0000", "0000", "1100"),
    (9, 1, 8 * 60 + 30, 2, 5, "c", 4, "1111", "0110", "1110"),
    (10, 2, 0, 1, 6, "a", 1, "1100", "1100", "1100"),
]


@pytest.fixture(scope="module")
def golden_hits(spark):
    rows = [
        (seq, f"http://shop.example/{page}", f"{page}.html", visitor(v), session(s), 0,
         DAY1 + (day - 1) * 24 * HOUR + minute * MIN, f"10.0.0.{ip}")
        for seq, day, minute, v, s, page, ip, *_ in GOLDEN
    ]
    return spark.createDataFrame(rows, "seq long, url string, urlname string, uvid string, ssid string, sscount int, sstime long, cip string")


@pytest.mark.parametrize(
    "rule,period,col",
    [("event_time", "day", 7), ("first_arrival", "day", 8), ("strict_prior", "half_day", 9)],
)
def test_golden_flags(golden_hits, rule, period, col):
    got = {
        r["seq"]: f"{r['uv']}{r['vv']}{r['newip']}{r['newcust']}"
        for r in FL.traffic_flags(golden_hits, rule, period).collect()
    }
    assert got == {row[0]: row[col] for row in GOLDEN}


@pytest.mark.parametrize("blocks", [1, 3, 64])
def test_golden_strict_flags_do_not_depend_on_blocks(golden_hits, blocks):
    got = {
        r["seq"]: f"{r['uv']}{r['vv']}{r['newip']}{r['newcust']}"
        for r in FL.traffic_flags(golden_hits, "strict_prior", "half_day", blocks=blocks).collect()
    }
    assert got == {row[0]: row[9] for row in GOLDEN}


def test_golden_legacy_exact_equals_strict_for_well_formed_ids(golden_hits):
    strict = FL.traffic_flags(golden_hits, "strict_prior", "half_day").orderBy("seq").collect()
    legacy = FL.traffic_flags_legacy_exact(golden_hits).orderBy("seq").collect()
    assert strict == legacy


@pytest.mark.parametrize(
    "as_of,expected",
    [
        (13 * 60, (4, 0.5, 105000.0, 1.25)),
        (14 * 60 + 1, (4, 0.25, 90000.0, 1.5)),
        (17 * 60, (2, 0.5, 0.0, 1.5)),
        (23 * 60, (0, None, None, None)),
    ],
)
def test_golden_engagement(golden_hits, as_of, expected):
    row = SE.engagement_at(golden_hits, DAY1 + as_of * MIN).collect()[0]
    assert (row["sessions"], row["br"], row["avgtime"], row["avgdeep"]) == expected


def test_engagement_series_matches_single_runs(golden_hits):
    series = {r["stime"]: r for r in SE.engagement_series(golden_hits).collect()}
    for hour in (13, 14, 17):
        one = SE.engagement_at(golden_hits, DAY1 + hour * HOUR).collect()[0]
        got = series[one["stime"]]
        assert (got["sessions"], got["br"], got["avgtime"], got["avgdeep"]) == (
            one["sessions"], one["br"], one["avgtime"], one["avgdeep"])


EXAMPLE = "http://shop.example/a|a.html|-|-|-|-|-|-|-|-|-|-|-|00000000000000000001|1000000001_0_1704099600000|10.0.0.1"
FIELDS = EXAMPLE.split("|")


def _with(pos, value):
    f = list(FIELDS)
    f[pos] = value
    return "|".join(f)


# line, expected reject reason, expected id_shape_ok (None when rejected)
LINES = [
    ("", "too_few_fields", None),
    ("|".join(FIELDS[:15]), "too_few_fields", None),
    ("|".join(FIELDS[:15]) + "|", "too_few_fields", None),
    (_with(14, "1000000001_0"), "bad_session_token", None),
    (_with(14, "1000000001_0_x"), "bad_time", None),
    (_with(14, "1000000001_0_ 1704099600000"), "bad_time", None),
    (EXAMPLE + "|extra", None, True),
    (_with(14, "1000000001_0_1704099600000_9"), None, True),
    (_with(14, "1000000001_x_1704099600000"), None, True),
    (_with(13, "42"), None, False),
    (EXAMPLE, None, True),
]


def test_malformed_lines(spark):
    lines = spark.createDataFrame([(i, line) for i, (line, _, _) in enumerate(LINES)], "seq long, line string")
    got = {r["seq"]: (r["reject_reason"], r["id_shape_ok"]) for r in P.audit_log_lines(lines).collect()}
    assert got == {i: (reason, shape) for i, (_, reason, shape) in enumerate(LINES)}
    parsed = {r["seq"]: r for r in P.parse_log_lines(lines).collect()}
    assert set(parsed) == {i for i, (_, reason, _) in enumerate(LINES) if reason is None}
    assert parsed[8]["sscount"] is None
    assert parsed[6]["cip"] == "10.0.0.1" and parsed[7]["sstime"] == 1704099600000
    assert parsed[10]["uvid"] == "00000000000000000001" and parsed[10]["ssid"] == "1000000001"


def test_replayed_message_is_one_hit(spark):
    lines = spark.createDataFrame([(1, EXAMPLE), (1, EXAMPLE), (2, EXAMPLE)], "seq long, line string")
    assert sorted(r["seq"] for r in P.parse_log_lines(lines).collect()) == [1, 2]


def test_daylight_saving_day_starts(spark):
    zone = "America/New_York"
    # 2026-03-08: local midnight is 05:00 UTC (EST), local noon 16:00 UTC (EDT).
    day_start = 1772946000000
    times = [day_start + 3 * HOUR, day_start + 10 * HOUR, day_start + 12 * HOUR, day_start + 22 * HOUR]
    df = spark.createDataFrame([(t,) for t in times], "sstime long")
    got = df.select(zone_day_start(F.col("sstime"), zone).alias("d"), zone_half_start(F.col("sstime"), zone).alias("h")).collect()
    noon = day_start + 11 * HOUR
    next_day = day_start + 23 * HOUR
    assert [(r["d"], r["h"]) for r in got] == [
        (day_start, day_start), (day_start, day_start), (day_start, noon), (day_start, noon)
    ]
    later = spark.createDataFrame([(next_day + HOUR,)], "sstime long")
    assert later.select(zone_day_start(F.col("sstime"), zone)).first()[0] == next_day


def _legacy_brute_force(rows):
    """The legacy lookups hit by hit, written plainly: a hit scores uv/vv
    unless a hit of smaller seq in its half-day, at a strictly smaller
    time, has a row key matching the pattern built from its id."""
    import re

    out = {}
    for seq, uvid, ssid, cip, t in rows:
        period = t - t % (12 * HOUR)
        earlier = [r for r in rows if r[0] < seq]
        in_window = [r for r in earlier if period <= r[4] < t]

        def key(r):
            return f"{r[4]}_{r[1]}_{r[2]}_{r[0] % 100}"

        uv_pat = re.compile("^[0-9]{13}_" + uvid + "_[0-9]{10}_[0-9]{1,2}$")
        vv_pat = re.compile("^[0-9]{13}_[0-9]{20}_" + ssid + "_[0-9]{1,2}$")
        uv = 0 if any(uv_pat.search(key(r)) for r in in_window) else 1
        vv = 0 if any(vv_pat.search(key(r)) for r in in_window) else 1
        newip = 0 if any(r[3] == cip for r in earlier) else 1
        newcust = 0 if any(r[1] == uvid for r in earlier) else 1
        out[seq] = (uv, vv, newip, newcust)
    return out


def test_legacy_exact_with_pattern_characters_in_ids(spark):
    # Made-up ids for the test: "1.3" as a pattern also matches "123", and
    # short or 21-digit ids never match the 20-digit visitor slot.
    t0 = DAY1 + 9 * HOUR
    rows = [
        (1, "123", session(1), "10.0.0.1", t0),
        (2, "1.3", session(2), "10.0.0.2", t0 + MIN),
        (3, "1.3", session(2), "10.0.0.2", t0 + 2 * MIN),
        (4, visitor(7), "10000000.1", "10.0.0.3", t0 + 3 * MIN),
        (5, visitor(7), "1000000001", "10.0.0.3", t0 + 4 * MIN),
        (6, visitor(8), "1000000001", "10.0.0.4", t0 + 5 * MIN),
        (7, "123", session(3), "10.0.0.1", t0 - MIN),
        (8, "4" * 21, session(4), "10.0.0.5", t0 + 6 * MIN),
        (9, "4" * 21, session(4), "10.0.0.5", t0 + 7 * MIN),
    ]
    df = spark.createDataFrame(rows, "seq long, uvid string, ssid string, cip string, sstime long")
    got = {
        r["seq"]: (r["uv"], r["vv"], r["newip"], r["newcust"])
        for r in FL.traffic_flags_legacy_exact(df).collect()
    }
    assert got == _legacy_brute_force(rows)
