"""Counters of a stream whose keys live in Spark's state store."""

import os
import tempfile

from clicklens.schemas import STORED_HITS
from clicklens.sources.tables import table_path
from clicklens.streaming.first_seen import FirstSeenStream
from clicklens.streaming.source import read_log_stream
from tests.compare import assert_same
from tests.conftest import data_dir
from tests.test_streams import _batch_flags, _split_log


def _run(spark, root, folder, tables, max_files=1, **kwargs):
    job = FirstSeenStream(spark, root, **kwargs)
    history = read_log_stream(spark, table_path(tables, "hit_history"), schema=STORED_HITS)
    job.start(read_log_stream(spark, folder, max_files), f"{root}/checkpoint", history).awaitTermination()
    return job


def test_counters_do_not_depend_on_splits_replays_or_restarts(spark):
    tables = data_dir("sf0.01")
    folder = _split_log(tables, 4, replay_rows=300)
    # Files with an underscore are not read.
    held = {os.path.join(folder, f"part-{i:03d}.parquet"): os.path.join(folder, f"_part-{i:03d}.parquet") for i in (2, 3)}
    for later, hidden in held.items():
        os.rename(later, hidden)
    root = tempfile.mkdtemp(prefix="clicklens-seen-")
    _run(spark, root, folder, tables)
    for later, hidden in held.items():
        os.rename(hidden, later)
    got = _run(spark, root, folder, tables).traffic()
    assert got.count() == got.select("seq").distinct().count()
    assert_same(got, _batch_flags(spark, tables).toPandas(), "state store")


def test_a_batch_run_again_writes_the_same_rows(spark, monkeypatch):
    tables = data_dir("sf0.001")
    folder, root = _split_log(tables, 3, replay_rows=5), tempfile.mkdtemp(prefix="clicklens-seenfail-")
    write, calls = FirstSeenStream._write, []

    def fails_once(self, keys, batch_id):
        write(self, keys, batch_id)
        calls.append(batch_id)
        if calls == [0, 1]:
            raise OSError("lost after writing")

    monkeypatch.setattr(FirstSeenStream, "_write", fails_once)
    try:
        _run(spark, root, folder, tables)
    except Exception as error:
        assert "lost after writing" in str(error)
    job = _run(spark, root, folder, tables, totals=True)
    assert calls == [0, 1, 1, 2]
    assert_same(job.traffic(), _batch_flags(spark, tables).toPandas(), "run again")
