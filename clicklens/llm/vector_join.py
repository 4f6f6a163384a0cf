"""Near-duplicate vectors by an epsilon grid order join.

Two unit vectors with a cosine of at least ``c`` lie at most
``eps = sqrt(2 - 2c)`` apart, also when projected on a few principal axes. The
vectors are sorted by the cells of a grid of width ``eps`` on the leading axes
(Boehm et al., 2001) and cut into intervals of that order. Pairs of intervals are
refined level by level; a pair whose bounding boxes lie more than ``eps`` apart
is skipped with all it holds. What remains is compared block by block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.common import about, cut_lineage
from clicklens.llm.components import connected_components

COSINE = 0.9
#: Leading axes of the grid, and those of the bounding boxes.
GRID_AXES, BOX_AXES = 4, 16
#: Vectors that show the principal axes; any axes give right results, these skip most.
AXES_SAMPLE = 20_000
#: Vectors of an interval at the lowest level, and intervals joined on the next.
INTERVAL, FANOUT = 4_000, 8
_SLICE = 512


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors scaled to length 1 in double precision, shorter ones filled with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(vectors), width))
    rows[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    rows /= np.maximum(np.abs(rows).max(1, keepdims=True, initial=0), 1e-300)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def _box_gap(a: str, b: str) -> Column:
    """Squared distance between two bounding boxes."""
    gap = lambda low, high: F.greatest(low - high, F.lit(0.0))
    one = F.zip_with(f"{a}.low", f"{b}.high", gap)
    other = F.zip_with(f"{b}.low", f"{a}.high", gap)
    return F.aggregate(F.zip_with(one, other, lambda x, y: x * x + y * y), F.lit(0.0), lambda total, x: total + x)


def _near_intervals(ordered: DataFrame, last: int, reach: float) -> DataFrame:
    """Pairs ``a`` <= ``b`` of intervals that may hold vectors within ``reach``."""
    axes = ordered.select("interval", F.posexplode("place").alias("axis", "x")).groupBy("interval", "axis").agg(F.min("x").alias("low"), F.max("x").alias("high"))
    boxes = cut_lineage(
        axes.groupBy("interval").agg(F.sort_array(F.collect_list(F.struct("axis", "low", "high"))).alias("box")).select("interval", F.col("box.low").alias("low"), F.col("box.high").alias("high"))
    )
    levels = [1]
    while last >= levels[-1]:
        levels.append(levels[-1] * FANOUT)
    pairs = boxes.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    for step in reversed(levels[:-1]):
        wide = boxes.select(F.floor(F.col("interval") / step).alias("interval"), F.posexplode(F.arrays_zip("low", "high")).alias("axis", "x"))
        wide = wide.groupBy("interval", "axis").agg(F.min("x.low").alias("low"), F.max("x.high").alias("high"))
        wide = wide.groupBy("interval").agg(F.sort_array(F.collect_list(F.struct("axis", "low", "high"))).alias("box"))
        children = F.sequence(F.lit(0), F.lit(FANOUT - 1))
        pairs = (
            pairs.withColumn("i", F.explode(children)).withColumn("j", F.explode(children))
            .select((F.col("a") * FANOUT + F.col("i")).alias("a"), (F.col("b") * FANOUT + F.col("j")).alias("b")).where("a <= b")
            .join(wide.select(F.col("interval").alias("a"), F.col("box").alias("left")), "a")
            .join(wide.select(F.col("interval").alias("b"), F.col("box").alias("right")), "b")
            .where(_box_gap("left", "right") <= reach**2)
            .select("a", "b")
        )
    return pairs


def _compare(width: int, cosine: float):
    """Per vector of two intervals: the weight of its links between them, and the
    first vector that these links connect it to."""

    def compare(table: pa.Table) -> pa.Table:
        ids, weight = table["id"].to_numpy(), table["weight"].to_numpy()
        interval, a, b = (table[c].to_numpy() for c in ("interval", "a", "b"))
        rows = unit_rows(table["embedding"], width)
        left, right = np.flatnonzero(interval == a), np.flatnonzero(interval == b)
        same = a[0] == b[0]
        links = np.zeros(len(ids), np.int64)
        far, near = np.zeros((2, 0), np.int64)
        for start in range(0, len(left), _SLICE):
            part = left[start : start + _SLICE]
            x, y = np.nonzero(rows[part] @ rows[right].T >= cosine)
            x, y = part[x], right[y]
            x, y = x[x != y], y[x != y]
            np.add.at(links, x, weight[y])
            if not same:
                np.add.at(links, y, weight[x])
            # Of the links found so far, a forest that connects the same vectors is enough.
            far, near = _forest(np.append(far, x), np.append(near, y), len(ids))
        root = np.arange(len(ids))
        root[far] = near
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "links": links[linked], "to": ids[root[linked]]})

    return compare


def _forest(x: np.ndarray, y: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Every vector of a connected group linked with the first of the group."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new][root]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(n))
    return moved, root[moved]


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per row of ``vectors`` (``vec_id`` long, ``embedding``): ``vec_id``,
    ``n_links`` (other vectors with a cosine of at least ``cosine``),
    ``component_id`` (smallest id reachable by links) and ``kept`` (it is its own).

    A vector that is null, empty, zero or holds a null or non-finite component
    links with nothing. Vectors of different lengths compare as if filled with
    zeros. Equal vectors are compared once and count each."""
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    usable = F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = cut_lineage(rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")))
    total, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = unit_rows(about(distinct, "id", AXES_SAMPLE).select("embedding").toArrow()["embedding"], width)
    axes = np.linalg.svd(np.cov(sample.T).reshape(width, width) if len(sample) > 1 else np.eye(width))[0][:, :BOX_AXES]
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)) * (1 + 1e-6) + 1e-9)

    @F.arrow_udf("array<double>")
    def project(embedding: pa.Array) -> pa.Array:
        places = unit_rows(embedding, width) @ axes
        return pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * places.shape[1], pa.int32()), pa.array(places.ravel()))

    cells = F.transform(F.slice("place", 1, GRID_AXES), lambda x: F.floor(x / reach))
    placed = cut_lineage(distinct.withColumn("place", project("embedding"))).withColumn("cell", cells)
    parts = max(1, total // INTERVAL)
    ordered = cut_lineage(
        placed.repartitionByRange(parts, "cell", "id").sortWithinPartitions("cell", "id").withColumn("at", F.monotonically_increasing_id())
    )
    counts = ordered.groupBy(F.shiftright("at", 33).alias("part")).agg(F.count("*").alias("n"))
    before = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    number = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)
    ordered = cut_lineage(
        ordered.withColumn("part", F.shiftright("at", 33)).join(F.broadcast(before), "part").withColumn("interval", F.floor(number / INTERVAL))
        .select("id", "weight", "embedding", "place", "interval")
    )
    pairs = cut_lineage(_near_intervals(ordered, (total - 1) // INTERVAL, reach))
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("interval"))
    found = cut_lineage(
        ordered.select("id", "weight", "embedding", "interval").join(F.broadcast(sides) if sides.count() <= 1 << 18 else sides, "interval")
        .groupBy("a", "b").applyInArrow(_compare(width, cosine), "id long, links long, to long")
    )
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        distinct.join(links, "id", "left").join(classes, "id", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)))
