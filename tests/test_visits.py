"""Visits, credit for payments, routes and active visitors on made-up hits."""

import collections
import datetime
import itertools
import random

from clicklens.operators.audience import active_visitors, summarise_days
from clicklens.operators.routes import frequent_routes
from clicklens.operators.visits import payment_attribution, visits_by_inactivity
from clicklens.plans import journeys

HITS = "seq long, sstime long, ssid string, uvid string, url string, urlname string"
HOUR = 3_600_000
DAY = 24 * HOUR


def test_visits_end_after_half_an_hour(spark):
    half = HOUR // 2
    rows = [
        (1, HOUR - 10, "s", "a", None, "in"), (2, HOUR - 10 + half, "t", "a", None, None),  # exactly half an hour, across an hour
        (3, HOUR - 9 + 2 * half, "t", "a", None, "next"), (4, HOUR - 9 + 2 * half, "t", "a", None, "out"),
        (5, 9 * HOUR, "", "b", None, None), (6, -(1 << 63), "x", "b", None, "early"), (7, (1 << 63) - 1, "x", "b", None, "late"),
    ]
    found = lambda rows: {tuple(r) for r in visits_by_inactivity(spark.createDataFrame(rows, HITS)).collect()}
    apart = {
        ("a", HOUR - 10, HOUR - 10 + half, 2, "in", None, 2), ("a", HOUR - 9 + 2 * half, HOUR - 9 + 2 * half, 2, "next", "out", 1),
        ("b", -(1 << 63), -(1 << 63), 1, "early", "early", 1), ("b", 9 * HOUR, 9 * HOUR, 1, None, None, 1), ("b", (1 << 63) - 1, (1 << 63) - 1, 1, "late", "late", 1),
    }
    assert found(rows) == apart
    late = (8, HOUR + half, "s", "a", None, "late")
    assert {r for r in found([*rows, late]) if r[0] == "a"} == {("a", HOUR - 10, HOUR - 9 + 2 * half, 5, "in", "out", 2)}


def test_credit_goes_to_the_last_campaign(spark):
    ad = lambda name: f"http://x/?utm_campaign={name}"
    rows = [
        (1, 0, "s", "a", ad("old"), "home"), (2, 5 * HOUR, "t", "a", ad("new"), "home"), (3, 5 * HOUR, "t", "a", None, "pay.html"),
        (4, 90 * DAY, "u", "a", None, "pay.html"), (5, 90 * DAY, "u", "a", ad("after"), "home"), (6, 3, "v", "b", None, "pay.html"),
        (7, 4, "v", "b", ad("own"), "pay.html"), (8, 1, "v", "a", None, "pay.html"),
    ]
    found = {r.seq: (r.uvid, r.paid_ms, r.campaign, r.touch_seq, r.touch_ms) for r in payment_attribution(spark.createDataFrame(rows, HITS)).collect()}
    assert found == {
        3: ("a", 5 * HOUR, "new", 2, 5 * HOUR), 4: ("a", 90 * DAY, "new", 2, 5 * HOUR), 6: ("b", 3, None, None, None),
        7: ("b", 4, "own", 7, 4), 8: ("a", 1, "old", 1, 0),
    }


def test_routes_equal_brute_force(spark):
    rng = random.Random(6)
    sessions = {f"s{i}": [rng.choice(["a", "b", "c", None, f"rare{i}"]) for _ in range(rng.randrange(1, 7))] for i in range(40)}
    rows = [(next(seq), place, name, "v", None, page) for seq in [itertools.count()] for name, pages in sessions.items() for place, page in enumerate(pages)]
    counts = collections.Counter(
        route for pages in sessions.values()
        for route in {r for n in range(2, 7) for r in itertools.combinations(pages, n) if None not in r}
    )
    wanted = {(route, n, n / 40) for route, n in counts.items() if n >= 6}
    found = frequent_routes(spark.createDataFrame(rows, HITS), least_share=0.15)
    assert {(tuple(r.pages), r.sessions, r.share) for r in found.collect()} == wanted
    assert frequent_routes(spark.createDataFrame([], HITS)).count() == 0


def test_active_visitors_of_any_range(spark, tmp_path):
    day = datetime.date(1970, 1, 1)
    hits = lambda rows: spark.createDataFrame(rows, "uvid string, sstime long")
    first = hits([("a", 0), ("b", 1), ("a", 2 * DAY), ("c", 40 * DAY), ("d", (1 << 63) - 1)])
    late = hits([("z", 5), ("a", 6)])
    found = active_visitors(summarise_days(first).unionByName(summarise_days(late))).collect()
    assert {((r.day - day).days, r.days): r.visitors for r in found} == {
        (0, 1): 3, (0, 7): 3, (0, 30): 3, (2, 1): 1, (2, 7): 3, (2, 30): 3, (40, 1): 1, (40, 7): 1, (40, 30): 1
    }
    many = hits([(f"v{i}", i % 3 * DAY) for i in range(60_000)])
    top = active_visitors(summarise_days(many), (3,)).orderBy("day").collect()[-1]
    assert abs(top.visitors - 60_000) < 3000
