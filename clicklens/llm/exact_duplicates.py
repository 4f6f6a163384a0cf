"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. All blocks are sorted, and each is named by
its rank among the distinct ones. Then the names of adjacent blocks are paired, and
the pairs are sorted and named in the same way, until every document has one name.
Equal names mean equal texts: values are compared whole, so nothing can collide.

Sorting deals equal blocks that fill more than one task out to several; ranks are
joined up across tasks afterwards. A long text is never gathered either: its blocks
travel as rows of their own.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.bytes import LOWER, text_blocks
from clicklens.llm.common import cut_lineage

BLOCK_BYTES = 1024
#: A group with more than this share of all documents is joined by broadcast; there are fewer than its inverse.
HOT_SHARE = 1 / 1000


def _cut(size: int):
    """Blocks of the normalised texts. An empty text is one empty block."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_blocks(batch[1]):
                data = LOWER[data]
                bounds = offsets.tolist()
                digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(bounds, bounds[1:])]
                count = np.maximum(1, -(-np.diff(offsets) // size))
                row = np.repeat(np.arange(end - start), count)
                place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                edges = np.append(offsets[row] + place * size, offsets[-1]).astype(np.int32)
                blocks = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(edges), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch[0].slice(start, end - start).take(pa.array(row)),
                        pa.array(digests, pa.binary()).take(pa.array(row)),
                        pa.array(count[row]),
                        pa.array(place),
                        blocks,
                    ],
                    ["id", "digest", "parts", "place", "value"],
                )

    return cut


def _rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the values of a task, sorted by hash and value, by their rank in it. The
    first and the last value stay beside their rank, to join it up with the tasks before
    and after, with the number of values that share their hash."""
    task, rank, last, held, opening = TaskContext.get().partitionId(), 0, (None, None), None, None
    names = ["id", "digest", "parts", "place", "task", "rank", "edge", "sharing"]
    closing = 1
    for batch in batches:
        size = len(batch)
        if not size:
            continue
        if held is not None:
            yield held
        value, code = batch["value"], batch["hash"].to_numpy()
        fresh = np.append(code[0] != last[0], code[1:] != code[:-1])
        new = np.append(value[0].as_py() != last[1], pc.not_equal(value[1:], value[:-1]).to_numpy(zero_copy_only=False)) | fresh
        ranks = rank + np.cumsum(new)
        starts = np.flatnonzero(fresh)
        if opening is None and len(later := starts[starts > 0] if last[0] is None else starts):
            opening = int(ranks[later[0]]) - 1
        if len(starts):
            closing = int(ranks[starts[-1]])
        first = last[0] is None
        rank, last = int(ranks[-1]), (code[-1], value[-1].as_py())
        edge = pa.concat_arrays([value[:1], pa.nulls(size - 1, value.type)]) if first else pa.nulls(size, value.type)
        columns = [*(batch[c] for c in names[:4]), pa.array(np.full(size, task)), pa.array(ranks), edge]
        held = pa.RecordBatch.from_arrays([*columns, pa.nulls(size, pa.int64())], names)
    if held is not None:
        end = pa.array([last[1]], held["edge"].type)
        sharing = pa.array([max(opening or rank, rank - closing + 1)])
        held = held.set_column(6, "edge", pa.concat_arrays([held["edge"][:-1], end]))
        yield held.set_column(7, "sharing", pa.concat_arrays([held["sharing"][:-1], sharing]))


def _code(value: str, salt: int) -> Column:
    """The hash by which values are sorted; each ``salt`` gives another."""
    return F.xxhash64(F.lit(salt), value)


def name_values(rows: DataFrame, salt: int = 0) -> DataFrame:
    """Replace ``value`` by ``name``, its rank among all distinct values.

    Values are sorted by hash first, so that the short hash is all that Spark samples to
    deal them out. Where different values of one hash meet at the edge of a task, they
    can't be joined up; all are then sorted anew under another hash."""
    spark, kind = rows.sparkSession, rows.schema["id"].dataType.simpleString()
    hashed = rows.withColumn("hash", _code("value", salt))
    ranked = cut_lineage(
        hashed.repartitionByRange("hash", "id", "place").sortWithinPartitions("hash", "value")
        .mapInArrow(_rank, f"id {kind}, digest binary, parts long, place long, task long, rank long, edge binary, sharing long")
    )
    # Two rows a task: its first and its last value.
    edge = F.struct(_code("edge", salt), "edge")
    edges = ranked.where("edge is not null").groupBy("task").agg(F.min_by(edge, "rank"), F.max_by(edge, "rank"), F.max("rank"), F.max("sharing"))
    named, last, before = 0, (None, None), []
    for task, first, end, ranks, sharing in edges.orderBy("task").collect():
        if sharing > 1 or first[0] == last[0] and first != last:
            return name_values(rows, salt + 1)
        named -= first == last
        before.append((task, named))
        named, last = named + ranks, end
    offsets = spark.createDataFrame(before, "task long, before long")
    return ranked.join(F.broadcast(offsets), "task").select("id", "digest", "parts", "place", (F.col("rank") + F.col("before")).alias("name"))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of documents whose ``text`` is equal after lower-casing A-Z.

    Per document: ``key``, ``keep_id`` (the largest key of its group), ``group_size``,
    ``kept`` (whether it is the one that stays) and ``digest`` (SHA-256 of its normalised text).
    A null text counts as empty; empty texts equal each other. Rows equal in key and
    text are one document and give one row. A null key is smaller than any other.
    An empty table gives an empty result."""
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(f"`{key}`").alias("id"), "text")
    rows = texts.mapInArrow(_cut(block_bytes), f"id {kind}, digest binary, parts long, place long, value binary")
    level, whole = 0, None
    while True:
        named = name_values(rows)
        done = named.where("parts = 1").select("id", "digest", F.lit(level).alias("level"), "name")
        whole = done if whole is None else whole.unionByName(done)
        left = named.where("parts > 1")
        if left.isEmpty():
            break
        # An odd last name is paired with none, which no other pair has.
        half = lambda side: F.max(F.when(F.col("place") % 2 == side, F.col("name")))
        pair = F.concat_ws(",", F.col("left").cast("string"), F.col("right").cast("string")).cast("binary")
        rows = (
            left.groupBy("id", "digest", F.ceil(F.col("parts") / 2).alias("parts"), F.floor(F.col("place") / 2).alias("place"))
            .agg(half(0).alias("left"), half(1).alias("right"))
            .select("id", "digest", "parts", "place", pair.alias("value"))
        )
        level += 1
    whole = cut_lineage(whole.distinct())
    groups = cut_lineage(whole.groupBy("level", "name").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    least = max(2, int(whole.count() * HOT_SHARE))
    hot = F.broadcast(groups.where(F.col("group_size") > least))
    found = whole.join(hot, ["level", "name"]).unionByName(
        whole.join(hot, ["level", "name"], "left_anti").join(groups.where(F.col("group_size") <= least), ["level", "name"])
    )
    return found.select(F.col("id").alias(key), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
