"""Watching the feed, setting robots apart and erasing visitors, on made-up rows."""

import datetime

from clicklens.operators.reports import feed_alerts
from clicklens.operators.robots import find_robots, robot_report, split_hits
from clicklens.plans.privacy import erase_visitors
from clicklens.sources.store import store_location

HOUR = datetime.timedelta(hours=1)
START = datetime.datetime(2026, 3, 1)


def test_silent_and_busy_hours_alert(spark):
    # Four messages an hour for eight days; on the last one, an hour is silent, one has two and one has nine.
    sent = {7 * 24 + 3: 0, 7 * 24 + 4: 2, 7 * 24 + 5: 9}
    hours = [h for h in range(8 * 24) for _ in range(sent.get(h, 4))]
    rows = [(i, START + h * HOUR) for i, h in enumerate(hours)]
    found = feed_alerts(spark.createDataFrame(rows + rows[:300], "seq long, received_at timestamp")).collect()
    assert {((r.hour_start - START) // HOUR - 7 * 24, r.messages, r.usual, r.alert) for r in found} == {(3, 0, 4, "low"), (5, 9, 4, "high")}
    assert feed_alerts(spark.createDataFrame([], "seq long, received_at timestamp")).count() == 0
    assert feed_alerts(spark.createDataFrame(rows[:40], "seq long, received_at timestamp")).count() == 0


def test_robots_are_set_apart_whole(spark):
    hour = 3_600_000
    robot = [("r", h * hour, "s", f"i{h % 3}") for h in range(20)] + [("r", 90 * 24 * hour, "t", "i0"), ("r", (1 << 63) - 1, "t", "i0")]
    people = [("p", (h + 10) * hour, "s", "i0") for h in range(28)]  # never twenty hours of one day
    hits = spark.createDataFrame(robot + people, "uvid string, sstime long, ssid string, cip string")
    robots = find_robots(hits)
    apart, others = split_hits(hits, robots)
    assert {r.uvid for r in apart.collect()} == {"r"} and others.count() == 28
    report = robot_report(robots, apart, 50).first()
    assert tuple(report) == ("r", datetime.date(1970, 1, 1), 1, 22, 2, 3, 22 / 50)


def test_no_trace_of_a_visitor_is_left(spark, tmp_path):
    given = str(tmp_path)
    cells = [("1_v_s_0", "url"), ("1_w_s_0", "uvId"), ("1_w_s_0", "url"), ("1_vv_s_0", "url"), ("v_1", "url")]
    tables = {
        "log_lines": ([(1, None, "a|v|b"), (1, None, "a|v|b"), (2, "v", ""), (3, None, "vv|a"), (4, None, None)], "seq long, msg_key string, line string"),
        "topic_records": ([("v", None), (None, "x|v"), (None, None)], "key string, value string"),
        "hit_history": ([("v",), (" v",), (None,)], "uvid string"),
        "hit_cells": ([(k, q, "v" if q == "uvId" else "x") for k, q in cells], "row_key string, qualifier string, value string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{given}/{name}.parquet")
    wanted = {"log_lines": (3, 2), "topic_records": (2, 1), "hit_history": (1, 2), "hit_cells": (3, 2)}
    assert {r.table_name: (r.erased, r.kept) for r in erase_visitors(spark, given, ["v"], f"{given}/new").collect()} == wanted
    again = erase_visitors(spark, store_location(spark, f"{given}/new"), ["v"]).collect()
    assert {r.table_name: (r.erased, r.kept) for r in again} == {name: (0, kept) for name, (_, kept) in wanted.items()}
