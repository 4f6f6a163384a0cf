"""Pages that the same visitors see, for "others also viewed" lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_RELATED = 10


def related_pages(hits: DataFrame, most: int = MOST_RELATED) -> DataFrame:
    """The ``most`` pages most closely tied to every page: ``urlname``, ``rank``,
    ``related``, ``visitors`` (those with hits on both) and ``share`` (of those with a
    hit on at least one). Of equal shares the one with more visitors comes first, then
    the smaller name. Hits without a page name are left out; copies change nothing.

    Visitors who saw the same pages are counted together before pairs of pages are
    formed, and pairs are summed in each task before the shuffle. So what is shuffled
    grows with the pairs of pages, not with the visitors. A visitor's distinct pages
    form one value: set robots apart first, since they see all pages of a site."""
    seen = hits.where("urlname is not null and uvid is not null").select("uvid", "urlname").distinct()
    tastes = seen.groupBy("uvid").agg(F.sort_array(F.collect_list("urlname")).alias("pages")).groupBy("pages").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        tastes.select("n", "pages", F.posexplode("pages").alias("i", "a"))
        .select("n", "a", F.explode(F.slice("pages", F.col("i") + 2, F.size("pages"))).alias("b"))
        .groupBy("a", "b").agg(F.sum("n").alias("visitors"))
    )
    alone = seen.groupBy("urlname").agg(F.count(F.lit(1)).alias("all"))
    both = F.explode(F.array(F.struct(F.col("a").alias("urlname"), F.col("b").alias("related")), F.struct(F.col("b").alias("urlname"), F.col("a").alias("related"))))
    ties = (
        pairs.select(both.alias("pair"), "visitors").select("pair.*", "visitors")
        .join(alone, "urlname")
        .join(alone.select(F.col("urlname").alias("related"), F.col("all").alias("others")), "related")
        .withColumn("share", F.col("visitors") / (F.col("all") + F.col("others") - F.col("visitors")))
    )
    rank = F.row_number().over(Window.partitionBy("urlname").orderBy(F.desc("share"), F.desc("visitors"), "related"))
    return ties.withColumn("rank", rank).where(F.col("rank") <= most).select("urlname", "rank", "related", "visitors", "share")
