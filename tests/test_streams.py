"""Stream results do not depend on micro-batch sizes, replays or restarts."""

import datetime
import os
import tempfile
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest

from clicklens.operators import parse as P
from clicklens.operators import seen as SN
from clicklens.schemas import TOPIC_RECORDS
from clicklens.sources.tables import read_hit_history, read_log_lines
from clicklens.streaming.engagement import SPREAD, EngagementStream, closed_windows
from clicklens.streaming.source import one_per_message, read_log_stream, topic_messages
from clicklens.streaming.landing import topic_hits_to_store
from clicklens.streaming.traffic import TrafficStream
from tests.compare import assert_same
from tests.conftest import data_dir


def _split_log(tables: str, parts: int, replay_rows: int = 0) -> str:
    """Write log_lines in ``parts`` files by seq order into a new folder,
    oldest first. With ``replay_rows``, the last file repeats that many rows
    of the first one (a replay of already delivered messages)."""
    folder = tempfile.mkdtemp(prefix="clicklens-logsplit-")
    table = pq.read_table(os.path.join(tables, "log_lines.parquet")).sort_by("seq")
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if replay_rows:
        import pyarrow as pa

        chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(0, replay_rows)])
    now = time.time() - 1000
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (now + i * 10, now + i * 10))
    return folder


def _batch_flags(spark, tables, rule="first_arrival", period="day"):
    new = P.parse_log_lines(read_log_lines(spark, tables))
    seen = SN.build_seen_keys(read_hit_history(spark, tables), period)
    return SN.incremental_flags(new, seen, rule, period)


def _run(job, spark, folder, checkpoint, max_files=1):
    q = job.start(one_per_message(read_log_stream(spark, folder, max_files)), checkpoint)
    q.awaitTermination()
    assert q.exception() is None


def _engage(job, spark, folder):
    job.run(one_per_message(read_log_stream(spark, folder, 1)), tempfile.mkdtemp(prefix="clicklens-engc-"))


@pytest.mark.parametrize("rule,period", [("first_arrival", "day"), ("strict_prior", "half_day")])
def test_traffic_stream_equals_batch_for_any_split(spark, rule, period):
    tables = data_dir("sf0.01")
    folder = _split_log(tables, 3, replay_rows=25)
    root = tempfile.mkdtemp(prefix="clicklens-stream-")
    job = TrafficStream(spark, root, rule, period, history=read_hit_history(spark, tables))
    _run(job, spark, folder, f"{root}/checkpoint")
    got = job.traffic()
    assert got.count() == got.select("seq").distinct().count()
    assert_same(got, _batch_flags(spark, tables, rule, period).toPandas(), f"stream {rule}")


def test_traffic_stream_resumes_after_stop(spark):
    tables = data_dir("sf0.001")
    folder = _split_log(tables, 3)
    later = os.path.join(folder, "part-002.parquet")
    held = os.path.join(folder, "_part-002.parquet")  # files with an underscore are not read
    os.rename(later, held)
    root = tempfile.mkdtemp(prefix="clicklens-restart-")
    history = read_hit_history(spark, tables)
    _run(TrafficStream(spark, root, history=history), spark, folder, f"{root}/checkpoint")
    os.rename(held, later)
    os.utime(later, None)
    job = TrafficStream(spark, root, history=history)
    _run(job, spark, folder, f"{root}/checkpoint")
    got = job.traffic()
    assert got.count() == got.select("seq").distinct().count()
    assert_same(got, _batch_flags(spark, tables).toPandas(), "restart")


def test_rerun_of_a_batch_replaces_its_rows(spark):
    tables = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="clicklens-rerun-")
    job = TrafficStream(spark, root, history=read_hit_history(spark, tables))
    job.prepare()
    batch = read_log_lines(spark, tables).dropDuplicates(["seq"])
    job.process(batch, 0)
    first = job.traffic().toPandas()
    job.process(batch, 0)
    assert_same(job.traffic(), first, "rerun")


def test_daily_totals_stream_is_split_independent(spark):
    tables = data_dir("sf0.01")
    one = TrafficStream(spark, tempfile.mkdtemp(prefix="clicklens-tot1-"), totals=True)
    _run(one, spark, _split_log(tables, 1), f"{one.root}/checkpoint")
    many = TrafficStream(spark, tempfile.mkdtemp(prefix="clicklens-tot4-"), totals=True)
    _run(many, spark, _split_log(tables, 4), f"{many.root}/checkpoint")
    assert_same(many.daily_totals(), one.daily_totals().toPandas(), "totals")


def test_engagement_stream_is_split_independent(spark):
    tables = data_dir("sf0.01")
    one = EngagementStream(spark, tempfile.mkdtemp(prefix="clicklens-eng1-"))
    _engage(one, spark, _split_log(tables, 1))
    many = EngagementStream(spark, tempfile.mkdtemp(prefix="clicklens-eng3-"))
    _engage(many, spark, _split_log(tables, 3, replay_rows=10))
    expected = one.engagement().toPandas()
    assert len(expected) > 0
    assert_same(many.engagement(), expected, "engagement split")


@pytest.mark.parametrize("rule,period", [("first_arrival", "day"), ("strict_prior", "half_day")])
def test_keyed_state_stream_equals_batch(spark, rule, period):
    from clicklens.streaming.keyed import KeyedTrafficStream

    tables = data_dir("sf0.001")
    folder = _split_log(tables, 2, replay_rows=5)
    root = tempfile.mkdtemp(prefix="clicklens-keyed-")
    job = KeyedTrafficStream(spark, root, rule, period, history=read_hit_history(spark, tables))
    _run(job, spark, folder, f"{root}/checkpoint")
    assert_same(job.traffic(), _batch_flags(spark, tables, rule, period).toPandas(), f"keyed {rule}")


def test_legacy_stream_quarantines_and_stores(spark):
    tables = data_dir("odd")
    folder = _split_log(tables, 2, replay_rows=20)
    root = tempfile.mkdtemp(prefix="clicklens-legacy-")
    job = TrafficStream(spark, root, "strict_prior", "half_day", history=read_hit_history(spark, tables), quarantine=True)
    _run(job, spark, folder, f"{root}/checkpoint")
    audited = P.audit_log_lines(read_log_lines(spark, tables).select("seq", "received_at", "line"))
    rejects = audited.where("reject_reason IS NOT NULL").select("seq", "received_at", "line", "reject_reason")
    assert_same(job.quarantined(), rejects.toPandas(), "quarantine")
    stored = job.stored_hits().select("seq", "url", "urlname", "uvid", "ssid", "sscount", "sstime", "cip")
    assert_same(stored, P.parse_log_lines(read_log_lines(spark, tables)).toPandas(), "stored hits")


def test_streams_start_with_a_batch_of_rejected_lines(spark):
    # The first file holds only malformed lines, the second the rest.
    tables = data_dir("odd")
    table = pq.read_table(os.path.join(tables, "log_lines.parquet")).sort_by("seq")
    lines = read_log_lines(spark, tables)
    rejected = {r["seq"] for r in P.audit_log_lines(lines).where("reject_reason IS NOT NULL").select("seq").collect()}
    import pyarrow as pa
    import pyarrow.compute as pc

    mask = pc.is_in(table["seq"], value_set=pa.array(sorted(rejected), pa.int64()))
    folder = tempfile.mkdtemp(prefix="clicklens-rejfirst-")
    now = time.time() - 1000
    for i, part in enumerate([table.filter(mask), table.filter(pc.invert(mask))]):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (now + i * 10, now + i * 10))
    root = tempfile.mkdtemp(prefix="clicklens-rejstream-")
    job = TrafficStream(spark, root, history=read_hit_history(spark, tables), quarantine=True, totals=True)
    _run(job, spark, folder, f"{root}/checkpoint")
    assert_same(job.traffic(), _batch_flags(spark, tables).toPandas(), "after rejected batch")
    # For the engagement stream the rejected lines must come first in seq
    # order too: give them made-up smaller seqs and the earliest arrival.
    head = table.filter(mask)
    head = head.set_column(0, "seq", pc.subtract(head["seq"], 10**12))
    earliest = pc.min(table["received_at"])
    head = head.set_column(1, "received_at", pa.array([earliest.as_py()] * head.num_rows, table.schema.field("received_at").type))
    ordered = tempfile.mkdtemp(prefix="clicklens-rejord-")
    whole = tempfile.mkdtemp(prefix="clicklens-rejwhole-")
    for i, part in enumerate([head, table.filter(pc.invert(mask))]):
        path = os.path.join(ordered, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (now + i * 10, now + i * 10))
    pq.write_table(pa.concat_tables([head, table.filter(pc.invert(mask))]), os.path.join(whole, "all.parquet"))
    eng = EngagementStream(spark, tempfile.mkdtemp(prefix="clicklens-rejeng-"))
    _engage(eng, spark, ordered)
    one = EngagementStream(spark, tempfile.mkdtemp(prefix="clicklens-rejeng1-"))
    _engage(one, spark, whole)
    expected = one.engagement().toPandas()
    assert len(expected) > 0
    assert_same(eng.engagement(), expected, "engagement after rejected batch")


def test_traffic_stream_with_state_compaction(spark):
    tables = data_dir("sf0.01")
    folder = _split_log(tables, 4, replay_rows=10)
    root = tempfile.mkdtemp(prefix="clicklens-compact-")
    job = TrafficStream(spark, root, "strict_prior", "half_day", history=read_hit_history(spark, tables), compact_every=1)
    _run(job, spark, folder, f"{root}/checkpoint")
    assert spark.read.parquet(job.snapshot_marks_path).count() >= 2
    assert_same(job.traffic(), _batch_flags(spark, tables, "strict_prior", "half_day").toPandas(), "compacted")


def test_a_further_sink_that_fails_once_gets_every_counter_once(spark):
    tables = data_dir("sf0.001")
    folder = _split_log(tables, 2, replay_rows=5)
    root = tempfile.mkdtemp(prefix="clicklens-sink-")
    calls, held = [], {}

    def sink(counters, batch_id):
        calls.append(batch_id)
        if len(calls) == 2:
            raise OSError("the sink is away")
        held[batch_id] = counters.toPandas()

    make = lambda: TrafficStream(spark, root, history=read_hit_history(spark, tables), further_sink=sink)
    with pytest.raises(Exception, match="the sink is away"):
        _run(make(), spark, folder, f"{root}/checkpoint")
    _run(make(), spark, folder, f"{root}/checkpoint")
    assert calls == [0, 1, 1]
    assert_same(make().traffic().drop("seq"), pd.concat(held.values()), "further sink")


def test_topic_messages_of_different_partitions_may_share_an_offset(spark):
    at = datetime.datetime(2026, 3, 15)
    rows = [(0, 0, at, None, b"a"), (1, 0, at, b"k", b"b"), (1, 0, at, b"k", b"b"), (0, 10**15, at, None, None), (999, 10**15, at, None, b"c")]
    records = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, key binary, value binary")
    got = [(r.partition, r.offset, r.line) for r in one_per_message(topic_messages(records)).orderBy("seq").collect()]
    assert got == [(0, 0, "a"), (0, 10**15, None), (1, 0, "b"), (999, 10**15, "c")]
    assert topic_messages(records).agg({"seq": "min"}).first()[0] > 10**15


def test_topic_hits_do_not_depend_on_restarts(spark):
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "topic_records.parquet"))
    folder, root = tempfile.mkdtemp(prefix="clicklens-topic-"), tempfile.mkdtemp(prefix="clicklens-topicrun-")
    half = table.num_rows // 2
    for part in (table.slice(half - 20), table.slice(0, half)):  # the later half first, with rows sent again
        pq.write_table(part, os.path.join(folder, f"{part.num_rows}.parquet"))
        messages = one_per_message(topic_messages(read_log_stream(spark, folder, schema=TOPIC_RECORDS)))
        topic_hits_to_store(messages, f"{root}/hits", f"{root}/rejects", f"{root}/checkpoint").awaitTermination()
    whole = P.parse_log_lines(topic_messages(spark.createDataFrame(table.to_pandas(), TOPIC_RECORDS)), keep=("partition", "offset"))
    got = spark.read.parquet(f"{root}/hits").select(*whole.columns)
    assert_same(got, whole.toPandas(), "topic hits")


def test_engagement_windows_are_emitted_once_across_restarts(spark):
    tables = data_dir("sf0.01")
    folder = _split_log(tables, 3)
    whole = EngagementStream(spark, tempfile.mkdtemp(prefix="clicklens-engone-"))
    _engage(whole, spark, folder)
    later, held = os.path.join(folder, "part-002.parquet"), os.path.join(folder, "_part-002.parquet")
    os.rename(later, held)
    root = tempfile.mkdtemp(prefix="clicklens-engtwo-")
    messages = lambda: one_per_message(read_log_stream(spark, folder, 1))
    EngagementStream(spark, root).run(messages(), f"{root}/checkpoint")
    early = EngagementStream(spark, root).engagement().count()
    os.rename(held, later)
    EngagementStream(spark, root).run(messages(), f"{root}/checkpoint")
    assert 0 < early < whole.engagement().count()
    assert_same(EngagementStream(spark, root).engagement(), whole.engagement().toPandas(), "engagement restart")


def test_hits_are_spread_before_they_are_copied_into_windows(spark):
    hits = spark.createDataFrame([], "seq long, ssid string, urlname string, sstime long")
    plan = closed_windows(hits)._jdf.queryExecution().optimizedPlan().toString()
    spread = plan.index(f"RepartitionByExpression [ssid")
    assert f", {SPREAD}" in plan[spread:].splitlines()[0] and plan.index("Expand") < spread
