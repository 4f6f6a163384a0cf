"""Connected components of a graph too large for one machine.

Alternates two steps until nothing changes (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): every node tells its larger
neighbours its smallest one, then its smaller neighbours. Each step is one
aggregation and one join; the number of rounds grows with the logarithm of the
number of nodes. The links of a node, two numbers each, meet in one partition of
a join; Spark's handling of skewed joins splits it if it grows large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.common import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` holds ``a`` and ``b`` (long, no nulls). Returns ``id`` and
    ``component``, the smallest id it can reach, for every node with a link to
    another node. No links: no rows."""
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least.hint("merge"), "u")
        edges = cut_lineage(
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v")))
            .where("u <> v")
            .distinct()
        )
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
