"""Pages that are alike in who links to them.

The similarity of two pages is the share of sources they have in common: common / all sources
of either. Each page's most similar ones are found exactly, without pairing up the targets of
sources that link to very many pages:

* Pairs that share a source with few links are counted from those sources.
* Hubs are the few sources with very many links. What a page shares with others through hubs
  alone depends on no more than which hubs link to it and how many sources it has. So pages are
  put into classes by these two, and classes are compared instead of pages. A page that is not among
  the first ``k + 1`` of its class by id, or not in the first ``k + 1`` that a class finds, has
  ``k`` better ones before it for every page of that class, and can be left out.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sketchrank.config import scratch_path

#: A source with more links than this is a hub: the others make at most this many pairs per link.
MOST_LINKS = 1000
#: Pairs are counted in so many partitions that each has about this many, however many pairs there are.
PAIRS = 500_000
#: The pairs of one page are dealt to so many partitions, which pass on no more than its first ones each.
PARTS = 4


def _similarity(common: str, size: str, other: str) -> Column:
    return F.col(common) / (F.col(size) + F.col(other) - F.col(common))


def _first(df: DataFrame, group: list[str], n: int, *order: Column) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("position", place).where(F.col("position") <= n)


def _partitions(links: DataFrame) -> int:
    """How many partitions the pairs of pages that share a source in ``links`` need."""
    count = F.col("count")
    pairs = links.groupBy("src").count().agg(F.sum(count * (count - 1) / 2)).first()[0] or 0
    return max(int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(pairs / PAIRS))


def _pairs_by_links(links: DataFrame, partitions: int) -> DataFrame:
    """``page, related_page`` with their sizes, hubs and the number of sources in ``links`` they share."""
    left = links.select("src", *(F.col(c).alias(f"{c}_a") for c in ("page", "size", "hubs")))
    right = links.select("src", *(F.col(c).alias(f"{c}_b") for c in ("page", "size", "hubs")))
    pairs = left.join(right, "src").where("page_a < page_b").repartition(partitions, "page_a", "page_b").groupBy("page_a", "page_b").agg(
        F.count("*").alias("shared"), *(F.first(c).alias(c) for c in ("size_a", "size_b", "hubs_a", "hubs_b")))
    common = F.col("shared") + F.size(F.array_intersect("hubs_a", "hubs_b"))
    pairs = pairs.withColumn("common_sources", common)
    turned = lambda a, b: pairs.select(F.col(f"page_{a}").alias("page"), F.col(f"page_{b}").alias("related_page"),
                                       "common_sources", F.col(f"size_{a}").alias("size"), F.col(f"size_{b}").alias("other"))
    return turned("a", "b").unionByName(turned("b", "a"))


def _pairs_by_hubs(pages: DataFrame, k: int) -> DataFrame:
    """For each page with hubs, the ``k + 1`` most similar ones if only hubs counted as common sources."""
    pages = pages.where(F.size("hubs") > 0)
    members = _first(pages, ["hubs", "size"], k + 1, F.col("page")).select("hubs", "size", "page")
    classes = members.select("hubs", "size").distinct().withColumn("hub", F.explode("hubs"))
    other = classes.toDF("other_hubs", "other", "hub")
    met = classes.join(other, "hub").groupBy("hubs", "size", "other_hubs", "other").agg(F.count("*").alias("common_sources"))
    found = met.join(members.toDF("other_hubs", "other", "related_page"), ["other_hubs", "other"])
    best = _first(found, ["hubs", "size"], k + 1, _similarity("common_sources", "size", "other").desc(), F.col("related_page"))
    return (pages.join(best.drop("position"), ["hubs", "size"]).where("page <> related_page")
            .select("page", "related_page", "common_sources", "size", "other"))


def related_pages(edges: DataFrame, k: int = 5, most_links: int = MOST_LINKS) -> DataFrame:
    """``page, position, related_page, common_sources, similarity``: up to ``k`` pages most alike per page.

    Repeated edges count once. Ties go to the page that is first in binary string order. Pages
    that share no source with any other are left out.
    """
    spark, folder = edges.sparkSession, scratch_path(edges.sparkSession, "related-pages")
    edges.select("src", F.col("dst").alias("page")).distinct().write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    links.groupBy("src").count().where(F.col("count") > most_links).select("src").write.parquet(f"{folder}/hubs")
    hubs = spark.read.parquet(f"{folder}/hubs")
    sizes = links.groupBy("page").agg(F.count("*").alias("size"))
    hubs_of = links.join(hubs, "src", "left_semi").groupBy("page").agg(F.sort_array(F.collect_list("src")).alias("hubs"))
    sizes.join(hubs_of, "page", "left").select("page", "size", F.coalesce("hubs", F.array().cast("array<string>")).alias("hubs")
                                               ).write.parquet(f"{folder}/pages")
    pages = spark.read.parquet(f"{folder}/pages")
    few = links.join(hubs, "src", "left_anti")
    partitions = _partitions(few)
    pairs = _pairs_by_links(few.join(pages, "page"), partitions)
    if not hubs.isEmpty():
        pairs = pairs.unionByName(_pairs_by_hubs(pages, k))
    # A pair may come from both; the count that has all common sources is the larger one.
    pairs = pairs.withColumn("part", F.pmod(F.hash("related_page"), F.lit(PARTS))).repartition(2 * partitions, "page", "part").groupBy(
        "page", "part", "related_page", "size", "other").agg(F.max("common_sources").alias("common_sources"))
    pairs = pairs.withColumn("similarity", _similarity("common_sources", "size", "other"))
    return _first(pairs, ["page"], k, F.desc("similarity"), F.col("related_page")).select(
        "page", "position", "related_page", F.col("common_sources").cast("bigint").alias("common_sources"), "similarity")
