"""Rules for URLs against a plain loop over all of them."""

import random

import pytest

from clicklens.llm import urls

RULES = "host string, path string, verdict string"


def best_rule(host: str, path: str, rules: list[tuple]) -> tuple:
    fitting = [
        (-len(h), -len(p), verdict, h + p) for h, p, verdict in rules if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return min(fitting)[3:1:-1] if fitting else (None, None)


@pytest.mark.parametrize("sent", [1 << 17, 0])
def test_rules_equal_a_plain_loop(spark, monkeypatch, sent):
    monkeypatch.setattr(urls, "BROADCAST_RULES", sent)
    rng = random.Random(3)
    # Made-up hosts and paths, with empty labels and ties among them.
    host = lambda: ".".join(rng.choice(["a", "b", "com", ""]) for _ in range(rng.randint(1, 4)))
    path = lambda: rng.choice(["", "/", "/x", "/x/", "/x/y", "/z"])
    rules = [(host(), path(), rng.choice(["allow", "block"])) for _ in range(60)]
    pages = [(i, host(), path()) for i in range(400)]
    found = urls.apply_rules(spark.createDataFrame(pages, "page_id long, host string, path string"), spark.createDataFrame(rules + rules, RULES))
    assert {r.page_id: (r.rule, r.given) for r in found.collect()} == {i: best_rule(h, p, rules) for i, h, p in pages}


def test_without_rules_none_fits(spark):
    pages = spark.createDataFrame([(1, "a.com", "/")], "page_id long, host string, path string")
    assert urls.apply_rules(pages, spark.createDataFrame([], RULES)).first()[3:] == (None, None)
