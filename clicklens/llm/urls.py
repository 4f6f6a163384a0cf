"""URL filtering by given rules and by association rules mined from them.

Given rules allow or block a host with its subdomains below a path. The URLs
they decide label the tokens of their hosts, paths and parameters. FP-growth
finds token combinations that go with a verdict; those with enough support and
confidence judge the URLs no rule covers, looked up through an inverted index
from token to combination. All steps are DataFrame operations.
"""

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.common import cut_lineage

#: A token combination counts from this share of the labelled URLs on ...
SUPPORT = 0.01
#: ... and if its verdict holds for this share of the URLs that have it.
CONFIDENCE = 0.8
#: Verdict of a URL that neither a rule nor a combination covers.
DEFAULT = "allow"
#: Rules that are sent to every executor, at some 100 bytes each.
BROADCAST_RULES = 1 << 17
#: Judged sets of tokens that are sent to every executor, at some 200 bytes each.
BROADCAST_TOKENS = 1 << 16
_VERDICT = "verdict="


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of ``url``. Both are empty for a
    null and for a text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``given`` (its verdict) to ``urls`` with ``host`` and
    ``path``; both are null where no rule fits. ``rules`` has ``host``, ``path``
    and ``verdict``. Of several fitting rules the one with the longest host, then
    path, wins; of equal ones the allowing one.

    The last labels of a host are looked up among the rules, once per number of
    labels that rules have. Up to ``BROADCAST_RULES`` rules go to every executor, and
    no URL is moved; more are joined by shuffles, whose hot keys Spark splits."""
    lists = cut_lineage(
        rules.where("host is not null and path is not null").groupBy(F.col("host").alias("ending")).agg(F.sort_array(F.collect_set(F.struct(
            (-F.length("path")).alias("order"), "verdict", F.concat("host", "path").alias("rule"), F.col("path").alias("below")
        ))).alias("fitting")).withColumn("depth", F.size(F.split("ending", r"\.", -1)))
    )
    total = lists.agg(F.sum(F.size("fitting")), F.collect_set("depth")).first()
    labels = F.split("host", r"\.", -1)
    found = urls
    depths = sorted(total[1], reverse=True)
    for depth in depths:
        some = lists.where(F.col("depth") == depth).select("ending", "fitting")
        ending = F.when(F.size(labels) >= depth, F.array_join(F.slice(labels, -depth, depth), "."))
        found = found.withColumn("ending", ending).join(F.broadcast(some) if total[0] <= BROADCAST_RULES else some, "ending", "left")
        best = F.get(F.filter("fitting", lambda r: F.startswith(F.col("path"), r.below)), F.lit(0))
        found = found.withColumn(f"best_{depth}", best).drop("ending", "fitting")
    best = F.coalesce(*(F.col(f"best_{d}") for d in depths)) if depths else F.lit(None).cast("struct<rule:string,verdict:string>")
    return found.withColumn("best", best).select(*urls.columns, F.col("best.rule").alias("rule"), F.col("best.verdict").alias("given"))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: the labels of its host, its path segments and
    the names of its parameters. Digits count as one sign, so that numbered pages
    of a kind look the same."""
    numberless = lambda text: F.regexp_replace(text, r"[0-9]+", "0")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    names = F.transform(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1))
    parts = ((F.split(host, r"\."), "host="), (F.split(numberless(path), "/"), "path="), (numberless(F.array_join(names, "&")), "name="))
    tokens = [F.transform(F.filter(p if i < 2 else F.split(p, "&"), lambda t: t != ""), lambda t, kind=kind: F.concat(F.lit(kind), t)) for i, (p, kind) in enumerate(parts)]
    return F.array_sort(F.array_distinct(F.concat(*tokens)))


def mine_combinations(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Token combinations that predict ``given``: ``combination`` (array),
    ``verdict``, ``confidence`` and ``support``. A combination is left out if a
    part of it predicts the same at least as surely."""
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(_VERDICT), "given"))).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    found = cut_lineage(
        mined.withColumn("goal", F.element_at("consequent", 1)).where(F.startswith("goal", F.lit(_VERDICT))).select(
            F.array_sort("antecedent").alias("combination"), F.substring("goal", len(_VERDICT) + 1, 1000).alias("verdict"), "confidence", "support"
        )
    )
    parts = found.select("verdict", F.col("combination").alias("part"), F.col("confidence").alias("surely"), F.element_at("combination", 1).alias("token"))
    whole = found.select("verdict", "combination", "confidence", F.explode("combination").alias("token"))
    needless = whole.join(parts, ["verdict", "token"]).where(
        "size(part) < size(combination) and surely >= confidence and size(array_except(part, combination)) = 0"
    )
    return found.join(needless.select("verdict", "combination").distinct(), ["verdict", "combination"], "left_anti")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``): ``host``, ``path``,
    ``rule`` (null if none fits), ``verdict`` (allow or block) and ``confidence``
    of the combination that gave it, if one did. Repeated rows are judged alike.
    Without a labelled URL, or for one with no telling tokens, the verdict is
    ``DEFAULT``."""
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = apply_rules(urls, rules).withColumn("tokens", url_tokens(F.col("url"), F.col("host"), F.col("path")))
    ruled = cut_lineage(ruled.drop("url"))
    labelled = ruled.where("given is not null")
    if labelled.isEmpty():
        return ruled.select("page_id", "host", "path", "rule", F.lit(DEFAULT).alias("verdict"), F.lit(None).cast("double").alias("confidence"))
    combinations = mine_combinations(labelled).withColumn("combination_id", F.xxhash64("combination", "verdict"))
    index = combinations.select("combination_id", "verdict", "confidence", "support", F.size("combination").alias("size"), F.explode("combination").alias("token"))
    baskets = ruled.where("given is null").select("tokens").distinct()
    hits = cut_lineage(
        baskets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
        .groupBy("tokens", "combination_id").agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("size", "confidence", "support", "verdict")))
        .where("n = size")
        .groupBy("tokens").agg(F.max(F.struct("confidence", "support", "verdict")).alias("best"))
    )
    hits = F.broadcast(hits) if hits.count() <= BROADCAST_TOKENS else hits
    return ruled.join(hits, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("given", "best.verdict", F.lit(DEFAULT)).alias("verdict"),
        F.when(F.col("given").isNull(), F.col("best.confidence")).alias("confidence"),
    )
