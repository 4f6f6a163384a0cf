"""Running minimum / maximum in a column's order, split so that no single
task holds a whole hot group.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key in
one task; a crawler or a shared IP can hold a third of all rows. Here the
order column is cut into contiguous blocks. Each row's result is combined
from (a) a window inside its ``(key, block)`` and (b) the carried extreme of
all earlier blocks of its key, computed from one aggregated row per
``(key, block)``. Both steps are bounded by the block size, not the key
size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS_PER_PARTITION = 4


def default_blocks(df: DataFrame) -> int:
    try:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        parts = 200
    return max(1, parts * BLOCKS_PER_PARTITION)


def prefix_extreme(
    df: DataFrame,
    partition_cols: list,
    order_col: str,
    value: Column,
    how: str = "min",
    inclusive: bool = False,
    out: str = "prefix",
    blocks: int = None,
) -> DataFrame:
    """Add ``out``: the ``how`` ('min' or 'max') of ``value`` over the rows
    of the same ``partition_cols`` that come before this row in
    ``order_col`` (and this row too when ``inclusive``). NULL values are
    ignored; NULL when there are none. ``order_col`` must be a BIGINT
    column, unique within a partition. ``blocks=1`` uses one plain window."""
    agg = F.min if how == "min" else F.max
    combine = F.least if how == "min" else F.greatest
    frame_end = Window.currentRow if inclusive else -1
    d = df.withColumn("_pv", value)
    blocks = default_blocks(df) if blocks is None else blocks
    if blocks <= 1:
        w = Window.partitionBy(*partition_cols).orderBy(order_col)
        w = w.rowsBetween(Window.unboundedPreceding, frame_end)
        return d.withColumn(out, agg("_pv").over(w)).drop("_pv")

    lo, hi = d.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        return d.withColumn(out, F.lit(None).cast(d.schema["_pv"].dataType)).drop("_pv")
    width = (hi - lo) // blocks + 1
    d = d.withColumn("_blk", F.expr(f"(`{order_col}` - ({lo})) div {width}"))

    w_local = Window.partitionBy(*partition_cols, "_blk").orderBy(order_col)
    local = d.withColumn(
        "_local", agg("_pv").over(w_local.rowsBetween(Window.unboundedPreceding, frame_end))
    )
    block_ext = d.groupBy(*partition_cols, "_blk").agg(agg("_pv").alias("_bv"))
    w_carry = Window.partitionBy(*partition_cols).orderBy("_blk")
    carry = block_ext.withColumn(
        "_carry", agg("_bv").over(w_carry.rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_bv")
    joined = local.join(carry, list(partition_cols) + ["_blk"], "inner")
    return joined.withColumn(out, combine("_local", "_carry")).drop("_pv", "_blk", "_local", "_carry")
