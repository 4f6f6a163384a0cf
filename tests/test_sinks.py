"""Jobs with sinks keep the right rows across runs and survive odd input."""

import datetime

import pytest

from clicklens.operators.flags import traffic_flags_legacy_exact
from clicklens.operators.sessions import engagement_ratios, session_stats
from clicklens.plans import engagement, history, hits, store, streams, traffic
from clicklens.sources.store import read_store

LOG = "seq long, received_at timestamp, msg_key string, line string"
HISTORY = "seq long, url string, urlname string, uvid string, ssid string, sscount int, sstime long, cip string, dt date"
DAY = 1772323200000  # 2026-03-01


def line(visitor: str, time: int, ip: str = "10.0.0.1") -> str:
    """A made-up log line."""
    return "|".join(["http://shop/a", "a", *["x"] * 11, visitor.zfill(20), f"{visitor.zfill(10)}_0_{time}", ip])


def tables(spark, folder, lines: list[tuple[int, str]]) -> str:
    at = datetime.datetime(2026, 3, 1, 12)
    spark.createDataFrame([(seq, at, None, text) for seq, text in lines], LOG).write.parquet(f"{folder}/log_lines.parquet")
    spark.createDataFrame([], HISTORY).write.parquet(f"{folder}/hit_history.parquet")
    return str(folder)


def test_a_second_load_keeps_the_first(spark, tmp_path):
    path = str(tmp_path / "store")
    first = tables(spark, tmp_path / "a", [(1, line("1", DAY)), (2, line("2", DAY + 86_400_000))])
    second = tables(spark, tmp_path / "b", [(3, line("3", DAY))])
    store.write_hit_history(spark, first, path, "one")
    store.write_hit_history(spark, second, path)
    assert {r.seq for r in read_store(spark, path).collect()} == {1, 2, 3}
    fewer = tables(spark, tmp_path / "c", [(1, line("1", DAY))])
    store.write_hit_history(spark, fewer, path, "one")
    assert {r.seq for r in read_store(spark, path).collect()} == {1, 3}


def test_a_batch_knows_what_earlier_batches_stored(spark, tmp_path):
    first = tables(spark, tmp_path / "a", [(1, line("1", DAY))])
    second = tables(spark, tmp_path / "b", [(5, line("1", DAY + 1000)), (6, line("2", DAY + 2000, "10.0.0.2"))])
    run = lambda folder, name: {
        r.seq: (r.uv, r.newcust, r.newip)
        for r in traffic.incremental_traffic_batch(spark, folder, str(tmp_path / "sink"), str(tmp_path / "store"), name).collect()
    }
    assert run(first, "x") == {1: (1, 1, 1)}
    assert run(second, "y") == {5: (0, 0, 0), 6: (1, 1, 1)}
    assert run(first, "x") == {1: (1, 1, 1)}


def test_quarantine_of_a_clean_feed_is_empty(spark, tmp_path):
    assert hits.quarantine_rejects(spark, tables(spark, tmp_path, [(1, line("1", DAY))])).count() == 0


@pytest.mark.parametrize("text", [line("1", 1772323200000000000), "no hit"])
def test_a_time_in_nanoseconds_or_no_hit_at_all_stops_no_job(spark, tmp_path, text):
    folder = tables(spark, tmp_path, [(1, text)])
    kept = int(text != "no hit")
    assert store.write_hit_history(spark, folder).count() == kept
    assert traffic.incremental_traffic_batch(spark, folder).count() == kept
    assert traffic.rebuild_traffic_counters(spark, folder).count() == kept
    assert traffic.day_by_day_flag_backfill(spark, folder).count() == kept
    for job in (traffic.daily_traffic_from_logs, traffic.daily_distinct_counts, traffic.approx_daily_distinct_counts, traffic.traffic_flags_local_zone, hits.period_starts):
        job(spark, folder).collect()


def test_the_smallest_and_largest_times_stop_no_job(spark, tmp_path):
    times = [-(1 << 63), (1 << 63) - 1, 0, DAY, DAY + 1, 1_772_323_200_000_000_000]
    lines = [(i, line(str(i % 4), time)) for i, time in enumerate(times * 2)]
    folder = tables(spark, tmp_path / "a", lines)
    parsed = hits.parse_log_lines(spark, folder).toPandas()
    assert sorted(parsed.sstime) == sorted(times * 2)
    parsed["dt"] = None
    spark.createDataFrame(parsed[HISTORY.replace(",", "").split()[::2]], HISTORY).write.parquet(str(tmp_path / "b" / "hit_history.parquet"))
    spark.createDataFrame([], LOG).write.parquet(str(tmp_path / "b" / "log_lines.parquet"))
    stored = str(tmp_path / "b")
    for job in (
        traffic.traffic_flags, traffic.traffic_flags_strict, traffic.traffic_flags_legacy_exact, traffic.traffic_flags_first_arrival,
        traffic.build_seen_keys, hits.period_starts, engagement.session_durations, engagement.session_summary,
        engagement.engagement_series, engagement.daily_engagement, traffic.approx_hourly_sessions, traffic.incremental_traffic_batch,
    ):
        job(spark, stored).collect()
    for job in (hits.late_hit_profile, traffic.daily_traffic_from_logs, traffic.hourly_traffic_from_logs, streams.stream_traffic_flags, streams.stream_traffic_counters, streams.stream_engagement):
        job(spark, folder).collect()


def test_mean_duration_of_six_sessions_in_nanoseconds(spark):
    # Each session has one hit in milliseconds and one from a client that sends nanoseconds.
    late = 1_772_323_200_000_000_000
    rows = [(2 * i + k, str(i), "p", time) for i in range(6) for k, time in enumerate((DAY, late))]
    stats = session_stats(spark.createDataFrame(rows, "seq long, ssid string, urlname string, sstime long"))
    assert engagement_ratios(stats).first().avgtime == pytest.approx(late - DAY, rel=1e-12)


def test_ids_that_are_patterns_match_like_patterns(spark):
    visitor, session = "1" * 20, "2" * 10
    hit = lambda seq, time, uvid: (seq, uvid, session, "i", DAY + time)
    # Made-up visitor ids: a broken pattern, one that matches the plain id, and one that only matches itself.
    rows = [hit(1, 5, visitor), hit(2, 9, "a("), hit(3, 9, "a("), hit(4, 9, "1{20}"), hit(5, 5, "1{20}"), hit(6, 4, "1+"), hit(7, 20, "[b]"), hit(8, 30, "[b]"), hit(9, 40, "b"), hit(10, 50, "[b]")]
    found = traffic_flags_legacy_exact(spark.createDataFrame(rows, "seq long, uvid string, ssid string, cip string, sstime long"))
    assert {r.seq for r in found.where("uv = 0").collect()} == {4, 10}


def test_a_repeated_load_ignores_later_ones(spark, tmp_path):
    day = lambda seq, visitor, ip: (seq, "u", "p", visitor, visitor, 1, DAY + seq, ip, None)
    first = spark.createDataFrame([day(1, "a", "i"), day(2, "a", None)], HISTORY)
    second = spark.createDataFrame([day(1, "b", "i"), day(2, "a", "j")], HISTORY)
    for hits, run in ((first, 1), (second, 2), (first, 1)):
        history.load_run(spark, hits.drop("dt"), str(tmp_path), run)
    got = spark.read.parquet(str(tmp_path / "traffic")).collect()
    assert {(r.batch, r.hit_id): (r.uv, r.vv, r.newip, r.newcust) for r in got} == {
        (1, "1"): (1, 1, 1, 1), (1, "2"): (0, 0, 0, 0), (2, "1"): (1, 1, 0, 1), (2, "2"): (0, 0, 1, 0)
    }


def test_a_message_delivered_again_in_a_later_batch_counts_once(spark, tmp_path):
    first = tables(spark, tmp_path / "a", [(11, line("1", DAY)), (12, line("2", DAY + 1000))])
    second = tables(spark, tmp_path / "b", [(11, line("1", DAY)), (13, line("2", DAY + 2000))])
    run = lambda folder, name: {
        r.seq: (r.uv, r.vv, r.newcust, r.newip)
        for r in traffic.incremental_traffic_batch(spark, folder, str(tmp_path / "sink"), str(tmp_path / "store"), name).collect()
    }
    assert run(first, "x") == {11: (1, 1, 1, 1), 12: (1, 1, 1, 0)}
    assert run(second, "y") == {13: (0, 0, 0, 0)}
    assert run(first, "x") == {11: (1, 1, 1, 1), 12: (1, 1, 1, 0)}
    assert run(second, "y") == {13: (0, 0, 0, 0)}
    assert sorted(r.seq for r in read_store(spark, str(tmp_path / "store")).collect()) == [11, 12, 13]


def test_a_late_message_of_smaller_seq_takes_the_flag_over(spark, tmp_path):
    days = [datetime.datetime(2026, 3, 1, 12), datetime.datetime(2026, 3, 2, 12)]
    lines = [(5, days[1], None, line("1", DAY)), (6, days[0], None, line("1", DAY + 1000)), (7, days[1], None, line("2", DAY))]
    spark.createDataFrame(lines, LOG).write.parquet(str(tmp_path / "log_lines.parquet"))
    spark.createDataFrame([], HISTORY).write.parquet(str(tmp_path / "hit_history.parquet"))
    by_day = traffic.day_by_day_flag_backfill(spark, str(tmp_path)).collect()
    assert {r.seq: (r.uv, r.vv, r.newcust, r.newip) for r in by_day} == {5: (1, 1, 1, 1), 6: (0, 0, 0, 0), 7: (1, 1, 1, 0)}
    assert sorted(by_day) == sorted(traffic.incremental_traffic_batch(spark, str(tmp_path)).collect())


def test_a_batch_reads_only_the_buckets_of_its_keys(spark, tmp_path):
    from clicklens.sources.seen_table import SeenTable, first_hits

    table = SeenTable(spark, str(tmp_path / "seen"), buckets=16)
    hits = lambda rows: spark.createDataFrame([(s, v, v, v, DAY) for s, v in rows], "seq long, uvid string, ssid string, cip string, sstime long")
    table.fold(first_hits(hits([(i, f"v{i}") for i in range(500)])), "a")
    few = first_hits(hits([(900, "v7"), (901, "new")]))
    table.fold(few, "b")
    found = table.look_up(few, "c")
    assert {(r.kind, r.key, r.first_seq, r.batch) for r in found.collect()} == {
        (k, key, *known) for k in ("uv", "vv", "newcust", "newip") for key, known in (("v7", (7, "a")), ("new", (901, "b")))
    }
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in plan
    assert {(r.first_seq, r.batch) for r in table.look_up(few, "b").where("key = 'new'").collect()} == {(None, None)}


def test_a_batch_adds_its_keys_without_rewriting_the_others(spark, tmp_path):
    from clicklens.sources.seen_table import SeenTable, first_hits

    table = SeenTable(spark, str(tmp_path / "seen"))
    hits = lambda rows: first_hits(spark.createDataFrame([(s, v, v, v, DAY) for s, v in rows], "seq long, uvid string, ssid string, cip string, sstime long"))
    files = lambda: {str(f) for f in (tmp_path / "seen").rglob("*.parquet")}
    table.fold(hits([(i, f"v{i}") for i in range(10, 60)]), "a")
    before = files()
    table.fold(hits([(5, "v10")]), "b")
    assert before < files()
    assert {(r.first_seq, r.batch) for r in table.look_up(hits([(90, "v10")]), "c").collect()} == {(5, "b")}


def test_a_repeated_engagement_run_replaces_its_row(spark, tmp_path):
    folder = tables(spark, tmp_path / "a", [])
    run = lambda hour: engagement.scheduled_engagement_run(spark, folder, DAY + hour * 3_600_000, str(tmp_path / "sink")).count()
    assert [run(1), run(1), run(2), run(1)] == [1, 1, 1, 1]
    assert spark.read.parquet(str(tmp_path / "sink")).count() == 2
