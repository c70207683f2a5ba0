"""Groups of pages that link in a circle: each page of a group can be reached from every other.

A round finds one group per colour. Every page hands its mark on along its links, and the
highest mark that reaches a page is its colour. The pages of that colour from which the page
with that mark can be reached are its group. Marks grow with a page's links, so the large group
at the heart of a graph is found in the first round. Pages that nothing links to, or that link
to nothing, are in no circle and are peeled off before each round.

Every step is stored, so plans stay short and a lost executor costs no earlier step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchrank.config import scratch_path


class _Steps:
    """Writes each step's table to a folder of its own and reads it back."""

    def __init__(self, spark, folder: str):
        self.spark, self.folder, self.numbers = spark, folder, count()

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{next(self.numbers)}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def _peel(links: DataFrame, steps: _Steps) -> DataFrame:
    """The links whose source is also linked to and whose target also links on."""
    before, left = None, links.count()
    while left and left != before:
        inner = links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
        links = steps.store(inner.join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"))
        before, left = left, links.count()
    return links


def _colour(links: DataFrame, steps: _Steps) -> DataFrame:
    """``page, colour``: the highest mark among the pages from which each page can be reached."""
    ends = lambda name: links.groupBy(F.col(name).alias("page")).agg(F.count("*").alias(name))
    mark = F.struct((F.col("src") * F.col("dst")).alias("weight"), "page")
    pages = steps.store(ends("src").join(ends("dst"), "page").select("page", mark.alias("colour"), F.lit(True).alias("new")))
    while not pages.where("new").isEmpty():
        offers = (links.join(pages.where("new").select(F.col("page").alias("src"), "colour"), "src")
                  .groupBy(F.col("dst").alias("page")).agg(F.max("colour").alias("offer")))
        better = F.coalesce(F.col("offer") > F.col("colour"), F.lit(False))
        pages = steps.store(pages.join(offers, "page", "left").select(
            "page", F.when(better, F.col("offer")).otherwise(F.col("colour")).alias("colour"), better.alias("new")))
    return pages.select("page", "colour")


def _reach_back(links: DataFrame, colours: DataFrame, steps: _Steps) -> DataFrame:
    """``page, colour, found``: whether the page that a colour stems from can be reached by ``links``."""
    root = F.col("colour.page") == F.col("page")
    pages = steps.store(colours.select("page", "colour", root.alias("found"), root.alias("new")))
    while not pages.where("new").isEmpty():
        offers = links.join(pages.where("new").select(F.col("page").alias("dst")), "dst").select(
            F.col("src").alias("page"), F.lit(True).alias("offer")).distinct()
        new = ~F.col("found") & F.col("offer").isNotNull()
        pages = steps.store(pages.join(offers, "page", "left").select(
            "page", "colour", (F.col("found") | new).alias("found"), new.alias("new")))
    return pages


def circular_groups(edges: DataFrame) -> DataFrame:
    """``page, group_id``: the pages of each circle of two or more, and of each page that links to itself.

    ``group_id`` is the group's first page in binary string order.
    """
    steps = _Steps(edges.sparkSession, scratch_path(edges.sparkSession, "circles"))
    links = _peel(steps.store(edges.where("src <> dst").select("src", "dst").distinct()), steps)
    found = edges.where("src = dst").select(F.col("src").alias("page"), F.col("src").alias("root")).distinct()
    while not links.isEmpty():
        colours = _colour(links, steps)
        end = lambda name: colours.select(F.col("page").alias(name), F.col("colour").alias(f"{name}_colour"))
        links = steps.store(links.join(end("src"), "src").join(end("dst"), "dst")
                            .where("src_colour = dst_colour").select("src", "dst"))
        pages = _reach_back(links, colours, steps)
        found = found.unionByName(pages.where("found").select("page", F.col("colour.page").alias("root")))
        left = pages.where("NOT found").select("page")
        links = _peel(steps.store(links.join(left.toDF("src"), "src", "left_semi").join(left.toDF("dst"), "dst", "left_semi")), steps)
    # A page that links to itself may also be part of a larger circle.
    groups = found.groupBy("root").agg(F.min("page").alias("group_id"), F.count("*").alias("n"))
    selfish = edges.where("src = dst").select(F.col("src").alias("page")).distinct().withColumn("loops", F.lit(True))
    members = found.join(groups, "root").groupBy("page").agg(F.max_by(F.struct("group_id", "n"), "n").alias("g"))
    return (members.join(selfish, "page", "left").where("g.n > 1 OR loops").select("page", F.col("g.group_id").alias("group_id")))


def rank_traps(edges: DataFrame) -> DataFrame:
    """``page, group_id, group_pages, entries, exits, trap`` for every page of a circular group.

    ``entries`` and ``exits`` count the edges into and out of the group, repeated ones each time.
    A group without exits is a trap: rank that enters it never leaves.
    """
    steps = _Steps(edges.sparkSession, scratch_path(edges.sparkSession, "rank-traps"))
    groups = steps.store(circular_groups(edges))
    end = lambda name: groups.select(F.col("page").alias(name), F.col("group_id").alias(f"{name}_group"))
    repeats = edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
    crossing = repeats.join(end("src"), "src", "left").join(end("dst"), "dst", "left").where("NOT (src_group <=> dst_group)")
    total = lambda name, column: crossing.groupBy(F.col(f"{name}_group").alias("group_id")).agg(F.sum("n").alias(column))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_pages"))
    counted = (sizes.join(total("dst", "entries"), "group_id", "left").join(total("src", "exits"), "group_id", "left")
               .fillna(0, ["entries", "exits"]).withColumn("trap", F.col("exits") == 0))
    return groups.join(counted, "group_id").select("page", "group_id", "group_pages", "entries", "exits", "trap")
