"""Reports on what visitors do, over all stored and logged hits."""

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import audience, related, robots, routes, visits
from clicklens.operators import journeys as J
from clicklens.operators.parse import parse_log_lines
from clicklens.plans.sinks import write_batch
from clicklens.schemas import HIT_COLUMNS
from clicklens.sources.store import new_batch_id, read_store, write_hits
from clicklens.sources.tables import one_per_seq, read_hit_history, read_log_lines
from clicklens.sources.workspace import run_folder


def _hits(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Stored and logged hits, copies included (the two never share a ``seq``)."""
    logged = parse_log_lines(read_log_lines(spark, tables_dir), dedup=False)
    return read_hit_history(spark, tables_dir).select(*columns).unionByName(logged.select(*columns))


def campaign_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, hits, new visitors and paying sessions of every advertising campaign."""
    return J.campaign_report(one_per_seq(_hits(spark, tables_dir, "seq", "sstime", "ssid", "uvid", "url", "urlname")))


def checkout_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per UTC day that go from a product list to the cart and on to payment."""
    return J.checkout_funnel(_hits(spark, tables_dir, "seq", "sstime", "ssid", "urlname"))


def page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, visitors, sessions, entries, exits, bounces and median stay of every page."""
    return J.page_report(one_per_seq(_hits(spark, tables_dir, "seq", "sstime", "ssid", "uvid", "urlname")))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the visitors first seen on a day come back on each later day."""
    return J.visitor_retention(_hits(spark, tables_dir, "uvid", "sstime"))


def visits_by_inactivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of every visitor, ended by half an hour without a hit, whatever the session ids."""
    return visits.visits_by_inactivity(one_per_seq(_hits(spark, tables_dir, "seq", "sstime", "ssid", "uvid", "urlname")))


def payment_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last campaign that brought the visitor of every payment."""
    return visits.payment_attribution(one_per_seq(_hits(spark, tables_dir, "seq", "sstime", "uvid", "url", "urlname")))


def frequent_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of pages that at least one session in a hundred follows."""
    return routes.frequent_routes(one_per_seq(_hits(spark, tables_dir, "seq", "sstime", "ssid", "urlname")))


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pages most closely tied to every page by common visitors, robots left out."""
    hits = _hits(spark, tables_dir, "uvid", "sstime", "urlname")
    return related.related_pages(robots.split_hits(hits, robots.find_robots(hits))[1])


def active_visitors(spark: SparkSession, tables_dir: str, summary_path: str = None, batch_id: str = None) -> DataFrame:
    """Distinct visitors of the last 1, 7 and 30 days for every day. The hits are added to
    the stored summaries as one more batch, without reading earlier hits; a repeated
    ``batch_id`` replaces its own. All ranges are answered from the summaries."""
    path = summary_path or run_folder(spark, "visitor_days") + "/summaries"
    write_batch(audience.summarise_days(_hits(spark, tables_dir, "uvid", "sstime")), path, batch_id or new_batch_id())
    return audience.active_visitors(spark.read.schema(audience.SUMMARY).parquet(path))


def screen_robots(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Set the hits of visitors that are active round the clock apart: theirs go to the
    store ``robots`` under ``root`` and all others to ``people``, both by UTC day. Returns
    one row per robot."""
    root = root or run_folder(spark, "screen_robots")
    found = robots.find_robots(_hits(spark, tables_dir, "uvid", "sstime"))
    found.write.mode("overwrite").parquet(f"{root}/found")
    found = spark.read.parquet(f"{root}/found")
    for name, part in zip(("robots", "people"), robots.split_hits(one_per_seq(_hits(spark, tables_dir, *HIT_COLUMNS)), found)):
        write_hits(part, f"{root}/{name}", mode="overwrite")
    apart, people = read_store(spark, f"{root}/robots"), read_store(spark, f"{root}/people")
    return robots.robot_report(found, apart, apart.count() + people.count())
