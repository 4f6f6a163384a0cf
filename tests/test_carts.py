"""Abandoned carts and related pages, on rows whose result is plain to see."""

import random
import tempfile

from clicklens.operators.related import related_pages
from clicklens.streaming.carts import CartStream

HOUR, WAIT = 3_600_000, 1_800_000
HITS = "seq long, ssid string, uvid string, urlname string, sstime long"


def reminders(spark, *batches):
    """What a stream reports of made-up hits in time that arrive in ``batches``; it
    is stopped and started again between them."""
    root = tempfile.mkdtemp(prefix="clicklens-carts-")
    job = CartStream(spark, root)
    for batch in batches:
        spark.createDataFrame(batch, HITS).coalesce(1).write.mode("append").parquet(job.kept_path)
        job.remind(f"{root}/checkpoint").awaitTermination()
    return sorted(tuple(r) for r in job.reminders().collect())


def test_limits_of_a_cart(spark):
    t = 100 * HOUR
    hits = [
        (1, "left", "b", "cart.html", t), (0, "left", "a", "cart.html", t),
        (2, "again", "c", "cart.html", t), (3, "again", "c", "cart.html", t + WAIT - 1),
        (4, "later", "d", "cart.html", t), (5, "later", "d", "cart.html", t + WAIT),
        (6, "paid", "e", "cart.html", t), (7, "paid", "e", "pay.html", t + WAIT - 1), (8, "paid", "e", "cart.html", t + WAIT),
        (9, "late", "f", "cart.html", t), (10, "late", "f", "pay.html", t + WAIT),
        (11, "before", "g", "pay.html", t - 1), (12, "before", "g", "cart.html", t),
        (13, "at_once", "h", "pay.html", t), (14, "at_once", "h", "cart.html", t),
    ]
    end = lambda at: [(99, "other", "z", None, at)]
    found = [
        ("again", t + WAIT - 1, "c"), ("before", t, "g"), ("late", t, "f"), ("later", t, "d"), ("later", t + WAIT, "d"),
        ("left", t, "a"), ("paid", t + WAIT, "e"),
    ]
    assert reminders(spark, hits + end(t + WAIT + HOUR + WAIT)) == found
    assert reminders(spark, hits, hits, end(t + HOUR + WAIT), end(t + WAIT + HOUR + WAIT)) == found
    due = [x for x in found if x[1] == t]
    assert reminders(spark, hits + end(t + HOUR + WAIT)) == due
    assert reminders(spark, hits + end(t + HOUR + WAIT - 1)) == []


def test_related_pages_equal_a_plain_count(spark):
    rng = random.Random(2)
    hits = [(f"v{rng.randrange(40)}", rng.choice(["a", "b", "ä", "B", "c d", "", "e"])) for _ in range(120)] + [("x", None), (None, "a"), ("y", "alone")]
    by = {}
    for visitor, page in hits:
        if visitor is not None and page is not None:
            by.setdefault(page, set()).add(visitor)
    expected = []
    for page, own in by.items():
        ties = sorted((-len(own & other) / len(own | other), -len(own & other), name) for name, other in by.items() if name != page and own & other)
        expected += [(page, i, name, -n, -share) for i, (share, n, name) in enumerate(ties[:3], 1)]
    frame = spark.createDataFrame(hits, "uvid string, urlname string")
    assert sorted(tuple(r) for r in related_pages(frame, 3).collect()) == sorted(expected)
    assert related_pages(frame.limit(0)).count() == 0
