"""First-seen traffic flags with keyed state in Spark's state store.

Each hit is stacked into its ``(kind, key, period_start)`` rows; rows are
grouped by that key (as one text value) and handed to :class:`FirstSeenProcessor`, which keeps per
key the earliest ``sstime`` and ``seq`` seen so far. The stored history is
loaded once as the operator's initial state. Each micro-batch then touches
only the keys it carries, in the state store (RocksDB), so its cost follows
the batch, not the history. All keys are kept, as ``newcust``/``newip``
mean "ever"; ``uv``/``vv`` keys of long-past days could be expired with a
state time-to-live once no late hit can reach them.

Per key and batch the rows are flagged in ``seq`` order with numpy:
``first_arrival`` flags the first row of a key never seen before;
``strict_prior`` flags ``uv``/``vv`` rows whose time is not above the
earliest earlier time of their key and period (state or earlier rows), and
the first row of a new ``newcust``/``newip`` key.
"""

import sys
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from clicklens.operators.flags import EVER_KINDS, KINDS, key_rows
from clicklens.operators.parse import parse_log_lines
from clicklens.operators.seen import build_seen_keys
from clicklens.streaming.source import use_rocksdb_state

OUTPUT_SCHEMA = "kind string, seq long, sstime long, won int"
STATE_SCHEMA = "first_sstime long, first_seq long"


class FirstSeenProcessor(StatefulProcessor):
    def __init__(self, rule: str):
        if rule not in ("first_arrival", "strict_prior"):
            raise ValueError(rule)
        self.rule = rule

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", STATE_SCHEMA)

    def _current(self):
        if self.seen.exists():
            t, s = self.seen.get()
            return t, s
        return None, None

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        t, s = self._current()
        it = int(initialState["first_sstime"].min())
        iseq = int(initialState["first_seq"].min())
        self.seen.update((it if t is None else min(t, it), iseq if s is None else min(s, iseq)))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")
        kind = pdf["kind"].iloc[0]
        times = pdf["sstime"].to_numpy(dtype=np.int64)
        seqs = pdf["seq"].to_numpy(dtype=np.int64)
        prev_t, prev_s = self._current()
        won = np.zeros(len(pdf), dtype=np.int32)
        if self.rule == "first_arrival" or kind in EVER_KINDS:
            if prev_s is None:
                won[0] = 1
        else:
            running = np.minimum.accumulate(times)
            before = np.empty_like(times)
            before[0] = np.iinfo(np.int64).max
            before[1:] = running[:-1]
            if prev_t is not None:
                before = np.minimum(before, prev_t)
            won = (times <= before).astype(np.int32)
        new_t = int(times.min()) if prev_t is None else min(prev_t, int(times.min()))
        new_s = int(seqs.min()) if prev_s is None else min(prev_s, int(seqs.min()))
        self.seen.update((new_t, new_s))
        yield pd.DataFrame({"kind": kind, "seq": seqs, "sstime": times, "won": won})

    def close(self) -> None:
        pass


def ship_processor() -> None:
    """Serialize this module's processor by value, so Python workers can
    run it without having the package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _state_key():
    """One text key per ``(kind, key, period_start)``; the parts are
    length-prefixed so that no two keys can run together. Grouping on one
    value, rather than three columns of which one may be NULL, also keeps
    the state of each key found again in later micro-batches."""
    period = F.coalesce(F.col("period_start").cast("string"), F.lit(""))
    return F.concat_ws(
        "|", F.col("kind"), F.length("key").cast("string"), F.col("key"), period
    )


def keyed_flags(
    messages: DataFrame,
    rule: str = "first_arrival",
    period: str = "day",
    zone: str = "UTC",
    history: DataFrame = None,
) -> DataFrame:
    """Streaming ``(kind, seq, sstime, won)`` rows, four per accepted hit of
    the de-duplicated ``messages``."""
    spark = messages.sparkSession
    use_rocksdb_state(spark)
    ship_processor()
    hits = parse_log_lines(messages, dedup=False).select("seq", "uvid", "ssid", "cip", "sstime")
    rows = key_rows(hits, period, zone).select(_state_key().alias("state_key"), "kind", "seq", "sstime")
    initial = None
    if history is not None:
        seen = build_seen_keys(history, period, zone)
        initial = seen.select(_state_key().alias("state_key"), "first_sstime", "first_seq").groupBy("state_key")
    return rows.groupBy("state_key").transformWithStateInPandas(
        statefulProcessor=FirstSeenProcessor(rule),
        outputStructType=OUTPUT_SCHEMA,
        outputMode="Append",
        timeMode="None",
        initialState=initial,
    )


def traffic_rows(flags: DataFrame) -> DataFrame:
    """One traffic row per hit from a micro-batch of keyed flags."""
    grouped = flags.groupBy("seq").agg(
        F.max("sstime").alias("_t"),
        *[F.max(F.when(F.col("kind") == k, F.col("won")).otherwise(0)).alias(k) for k in KINDS],
    )
    return grouped.select(
        "seq",
        F.timestamp_millis("_t").alias("date"),
        F.lit(1).cast("int").alias("pv"),
        *[F.col(k).cast("int").alias(k) for k in ("uv", "vv", "newip", "newcust")],
    )


class KeyedTrafficStream:
    """Per-hit counters on a stream with keyed state: the choice when the
    history is too large to re-read every micro-batch. Each micro-batch's
    counters replace the sink partition of its batch id."""

    def __init__(self, spark: SparkSession, root: str, rule: str = "first_arrival", period: str = "day", history: DataFrame = None):
        self.spark = spark
        self.rule = rule
        self.period = period
        self.history = history
        self.traffic_path = f"{root}/traffic"

    def _sink(self, batch: DataFrame, batch_id: int) -> None:
        from clicklens.plans.sinks import write_batch

        write_batch(traffic_rows(batch), self.traffic_path, batch_id)

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict = None):
        flags = keyed_flags(messages, self.rule, self.period, history=self.history)
        writer = flags.writeStream.foreachBatch(self._sink).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def traffic(self) -> DataFrame:
        from clicklens.schemas import TRAFFIC_COLUMNS

        return self.spark.read.parquet(self.traffic_path).select(*TRAFFIC_COLUMNS)
