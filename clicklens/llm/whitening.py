"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The covariance matrix is never formed. A pass over the distinct vectors gives its
product with a narrow block of directions, each vector centred before it is
multiplied. A polynomial of the matrix, built up pass by pass with Chebyshev's
recurrence, shrinks the directions of small variance; QR and a Rayleigh-Ritz step
then turn the block into principal axes. This repeats until the axes satisfy the
eigenvalue equation as closely as double precision allows.

Vectors stay on the executors: a pass returns one small matrix of sums.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.common import cut_lineage

#: Directions iterated at once. More than are asked for: the further the variance
#: of the last one lies below that of the wanted ones, the fewer passes it takes.
BLOCK = 32
#: Passes between two Rayleigh-Ritz steps.
DEGREE = 10
#: Passes that bound the smallest variance from below.
BOUND_STEPS = 10
#: Vectors packed into one row of the fit list.
PACKED = 4096
#: Bytes of the fit list that one task of a pass reads, about.
TASK_BYTES = 1 << 23
#: Greatest residual of a certified axis, as a share of the largest variance.
RESIDUAL = 1e-10
#: Rayleigh-Ritz steps after which the iteration counts as failed.
MOST_ROUNDS = 100


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _pack(width: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch[0], width)
            yield pa.RecordBatch.from_arrays([pa.array([x[i : i + PACKED].tobytes() for i in range(0, len(x), PACKED)], pa.binary())], ["x"])

    return pack


def _summed(fit: DataFrame, width: int, shape: tuple[int, ...], part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(x)`` over all blocks ``x`` of the fit list. Each task adds up
    its own blocks, and one more task their sums, cell by cell."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for block in batch[0]:
                total += part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width).astype(float))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"])

    out = np.zeros(int(np.prod(shape)))
    for row in fit.mapInArrow(add, "cell int, value double").repartition(1).groupBy("cell").agg(F.sum("value").alias("value")).collect():
        out[row.cell] = row.value
    return out.reshape(shape)


def least_variance(product: Callable[[np.ndarray], np.ndarray], width: int, rng: np.random.Generator) -> float:
    """A lower bound of the smallest eigenvalue, from a few steps of Lanczos."""
    v = rng.standard_normal((width, 1))
    v, before, beta, diagonal, beside = v / np.linalg.norm(v), np.zeros((width, 1)), 0.0, [], []
    for _ in range(min(BOUND_STEPS, width)):
        w = product(v) - beta * before
        diagonal.append((v.T @ w).item())
        w -= diagonal[-1] * v
        beta = float(np.linalg.norm(w))
        beside.append(beta)
        if beta <= 1e-12 * abs(diagonal[0]):
            break
        before, v = v, w / beta
    steps = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    return max(0.0, float(np.linalg.eigvalsh(steps)[0]) - beta)


def principal_axes(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a positive semidefinite matrix, falling,
    and their unit eigenvectors as columns. ``product(q)`` multiplies it with ``q``."""
    rng = np.random.default_rng(11)
    size = min(width, BLOCK + wanted)
    floor = least_variance(product, width, rng) if size < width else 0.0
    q = np.linalg.qr(rng.standard_normal((width, size)))[0]
    last = np.inf
    for _ in range(MOST_ROUNDS):
        y = product(q)
        inner = q.T @ y
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, y = q @ turn, y @ turn
        top = max(float(values[0]), 0.0)
        residual = float(np.linalg.norm(y - q * values, axis=0)[:wanted].max())
        if size == width or residual <= RESIDUAL * top and residual > last / 2:
            return np.maximum(values[:wanted], 0.0), q[:, :wanted]
        last = residual
        # Chebyshev's polynomial stays within 1 between floor and the block's least value and grows fast above.
        middle, half = (values[-1] + floor) / 2, max((values[-1] - floor) / 2, 1e-9 * top)
        scale = sigma = half / (top - middle)
        older, newer = q, (y - middle * q) * (sigma / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / scale - sigma)
            older, newer = newer, (product(newer) - middle * newer) * (2 * following / half) - sigma * following * older
            sigma = following
        q = np.linalg.qr(newer)[0]
    raise ArithmeticError(f"the principal axes leave a residual of {last} after {MOST_ROUNDS} rounds")


def whiten(vectors: DataFrame, key: str = "vec_id", wanted: int = 4) -> DataFrame:
    """Coordinates of every row of ``vectors`` on the first ``wanted`` principal
    axes, scaled to variance one: a row per vector and ``component`` (from 1).

    Entries ``c`` of ``embedding`` are rounded down to multiples of 1/256 and kept as
    whole numbers ``x = floor(256 c)``. Means, variances and axes are those of the
    distinct vectors, so that copies don't pull an axis towards them.

    * ``n``: distinct vectors; ``deviation``: squared distance from their mean times
      ``n`` squared, exact, null if it exceeds a long;
    * ``whitened``: null on an axis without variance;
    * ``explained``: share of the whole variance, null if there is none;
    * ``identity_error``: how far the covariance of ``whitened``, measured in a pass of
      its own, is from the identity at most; 0 if no axis has variance.

    Null vectors and vectors with a null or non-finite entry give no rows. Shorter
    vectors count as if filled with zeros. Repeated rows each give their own. Without a
    usable vector the result is empty."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    rows = vectors.where(F.coalesce(F.forall("embedding", finite), F.lit(False))).select(F.col(f"`{key}`"), whole.alias("x"))
    schema = f"`{key}` {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    width = rows.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))
    rows = rows.withColumn("x", F.when(F.size("x") == width, F.col("x")).otherwise(F.concat("x", zeros)))
    distinct = cut_lineage(rows.select("x").distinct().mapInArrow(_pack(width), "x binary"))

    size = int(distinct.agg(F.sum(F.octet_length("x"))).first()[0])
    n = size // (8 * width)
    # Dozens of passes follow: their tasks should be as many as the data needs, not as the shuffle had.
    distinct = distinct.coalesce(-(-size // TASK_BYTES))
    totals = _exact_totals(distinct, width)
    mean = np.array([t / n for t in totals])
    trace = float(_summed(distinct, width, (1,), lambda x: np.square(x - mean).sum(keepdims=True).reshape(1))[0]) / n

    def product(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x -= mean
            return x.T @ (x @ q)

        return _summed(distinct, width, q.shape, part) / n

    wanted = min(wanted, width)
    values, axes = principal_axes(product, width, wanted)
    varied = values > 1e-12 * trace
    scales = np.where(varied, 1 / np.sqrt(np.where(varied, values, 1)), 0)
    off = np.abs((axes * scales).T @ product(axes * scales) - np.diag(varied.astype(float))).max()
    explained = [v / trace if trace else None for v in values.tolist()]

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array([t if abs(t) < 2**63 else 0 for t in totals], np.int64)
        for batch in batches:
            x = _rows(batch[1], width)
            distance = np.square(n * x.astype(float) - np.array(totals, float)).sum(axis=1)
            exact = np.square(n * x - sums).sum(axis=1)
            # Past 2^63 the whole numbers have wrapped round.
            fits = (distance < 2.0**63 * (1 + 1e-9)) & (exact >= 0)
            whitened = (x - mean) @ axes * scales
            size = len(x)
            yield pa.RecordBatch.from_arrays(
                [
                    batch[0].take(pa.array(np.repeat(np.arange(size), wanted))),
                    pa.array(np.tile(np.arange(1, wanted + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * wanted, n)),
                    pa.array(np.repeat(exact, wanted), mask=np.repeat(~fits, wanted)),
                    pa.array(whitened.ravel(), mask=np.tile(~varied, size)),
                    pa.array(explained * size, pa.float64()),
                    pa.array(np.full(size * wanted, off)),
                ],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(coordinates, schema)


def _exact_totals(fit: DataFrame, width: int) -> list[int]:
    """The exact sum of every dimension over the fit list."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * width
        for batch in batches:
            for block in batch[0]:
                x = np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width)
                # Halves of 32 bits can't overflow within a block.
                high, low = (x >> 32).sum(axis=0).tolist(), (x & 0xFFFFFFFF).sum(axis=0).tolist()
                total = [t + (h << 32) + l for t, h, l in zip(total, high, low)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(list(map(str, total)))], ["cell", "value"])

    sums = fit.mapInArrow(add, "cell int, value string").repartition(1).groupBy("cell").agg(F.sum(F.col("value").cast("decimal(28,0)")).alias("value"))
    found = {row.cell: int(row.value) for row in sums.collect()}
    return [found.get(i, 0) for i in range(width)]
