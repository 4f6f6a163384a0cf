"""Reports on visitors' ways through the site, on rows whose result is plain to see."""

import pytest

from clicklens.operators import journeys as J

HITS = "seq long, sstime long, ssid string, uvid string, url string, urlname string"
DAY = 86_400_000


@pytest.fixture(scope="module")
def hits(spark):
    # Made-up visits: s1 buys, s2 sees the pages in the wrong order, s3 is one hit on an unnamed page.
    return spark.createDataFrame([
        (1, 0, "s1", "a", "http://x/?q=1&utm_campaign=spring&utm_campaign=no#?utm_campaign=no", "list.html"),
        (2, 1000, "s1", "a", None, "cart.html"),
        (3, 1000, "s1", "a", None, "list.html"),
        (4, 9 * 3_600_000, "s1", "a", "http://x/", "pay.html"),
        (5, DAY, "s2", "a", "http://x/#?utm_campaign=no", "pay.html"),
        (6, DAY + 5, "s2", "b", "http://x/?utm_campaign=late", "list.html"),
        (7, 2 * DAY, "s3", "b", "http://x/?utm_campaign=", None),
        (8, (1 << 63) - 1, "s4", "c", None, "list.html"),
        (9, -(1 << 63), "s4", "d", None, "list.html"),
    ], HITS)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_campaigns(hits):
    assert rows(J.campaign_report(hits)) == {("spring", 1, 4, 1, 1), (None, 3, 5, 3, 1)}


def test_funnel(hits):
    found = {(str(r.day), r.step): (r.sessions, r.share) for r in J.checkout_funnel(hits).collect()}
    assert found["1970-01-01", 3] == (1, 1.0)
    assert found["1970-01-02", 1] == (1, 1.0) and found["1970-01-02", 2] == (0, 0.0)
    assert found["1970-01-03", 1] == (0, 0.0)
    assert found["None", 1] == (1, 1.0) and len(found) == 12


def test_pages(hits):
    assert rows(J.page_report(hits)) == {
        ("list.html", 5, 4, 3, 2, 2, 0, 9 * 3_600_000 - 1000),  # of 1 s, 9 h less 1 s, and a time beyond BIGINT
        ("cart.html", 1, 1, 1, 0, 0, 0, 0),
        ("pay.html", 2, 1, 2, 1, 1, 0, 5),
        (None, 1, 1, 1, 1, 1, 1, None),
    }


def test_retention(hits):
    found = {(str(r.cohort_day), r.day_number): (r.visitors, r.cohort_size, r.share) for r in J.visitor_retention(hits).collect()}
    assert found == {
        ("1970-01-01", 0): (1, 1, 1.0), ("1970-01-01", 1): (1, 1, 1.0),
        ("1970-01-02", 0): (1, 1, 1.0), ("1970-01-02", 1): (1, 1, 1.0),
    }


def test_no_hits(hits):
    none = hits.limit(0)
    for report in (J.campaign_report, J.checkout_funnel, J.page_report, J.visitor_retention):
        assert report(none).count() == 0
