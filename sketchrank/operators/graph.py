"""Link-graph operators for the project's PageRank variant.

The variant, for the set S of pages with at least one out-link:

    rank_0(p)   = 1                                                     for p in S
    rank_t+1(p) = q5(0.15 + 0.85 * sum over edges q->p of rank_t(q) / out_degree(q))

Only pages in S are ranked. Links to pages outside S still count in the out-degree, so
the rank they carry is lost. Repeated edges count each time and self-loops contribute
normally. A page with no in-links gets 0.15.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sketchrank.config import scratch_path
from sketchrank.functions.numeric import q5

DAMPING = 0.85

# A source is heavy when it holds more than 1 / (HEAVY_FACTOR * partitions) of all edges. At most
# HEAVY_FACTOR * partitions sources are, so a table with a row for each can be broadcast.
HEAVY_FACTOR = 4

TOKEN_PATTERN = r"\S+"


def tokens(line: str = "line") -> F.Column:
    """Maximal runs of non-white-space characters (space, tab, CR, LF, FF, VT separate)."""
    return F.regexp_extract_all(F.col(line), F.lit(TOKEN_PATTERN), F.lit(0))


def parse_link_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``src, dst`` from lines with exactly two tokens; other lines are skipped."""
    t = lines.select(tokens(line).alias("_t"))
    return t.where(F.size("_t") == 2).select(F.col("_t")[0].alias("src"), F.col("_t")[1].alias("dst"))


def malformed_link_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``line, tokens``: lines whose token count is not two, exactly as given."""
    t = lines.select(F.col(line).alias("line"), F.size(tokens(line)).cast("int").alias("tokens"))
    return t.where(F.col("tokens") != 2)


def out_degrees(edges: DataFrame) -> DataFrame:
    """``src, out_degree``: edges leaving each source, repeats and self-loops included."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def inlink_counts(edges: DataFrame) -> DataFrame:
    """``page, inlinks, ranked``: edges into each target and whether it is also a source."""
    ins = edges.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("inlinks"))
    srcs = edges.select(F.col("src").alias("page")).distinct().withColumn("ranked", F.lit(True))
    return ins.join(srcs, "page", "left").select(
        "page", "inlinks", F.coalesce("ranked", F.lit(False)).alias("ranked")
    )


def pages_without_inlinks(edges: DataFrame) -> DataFrame:
    """``page``: sources that no edge points to."""
    srcs = edges.select(F.col("src").alias("page")).distinct()
    # Distinct targets first: a hub target then costs one row, not all its in-links.
    return srcs.join(edges.select(F.col("dst").alias("page")).distinct(), "page", "left_anti")


def unranked_targets(edges: DataFrame) -> DataFrame:
    """``page, inlinks``: targets that are no edge's source, with their in-link count."""
    ins = edges.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("inlinks"))
    return ins.join(edges.select(F.col("src").alias("page")).distinct(), "page", "left_anti")


def build_adjacency(edges: DataFrame) -> DataFrame:
    """``src, links``: each source's targets, repeats kept, in binary string order."""
    return edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("links"))


def explode_links(adjacency: DataFrame) -> DataFrame:
    """``src, dst, out_degree`` from an adjacency table."""
    return adjacency.select(
        "src", F.size("links").cast("bigint").alias("out_degree"), F.explode("links").alias("dst")
    ).select("src", "dst", "out_degree")


def init_ranks(edges: DataFrame) -> DataFrame:
    """``page, rank``: rank 1.0 (not 1/N) for every distinct source."""
    return edges.select(F.col("src").alias("page")).distinct().withColumn("rank", F.lit(1.0))


def _heavy_share(edges: DataFrame) -> F.Column:
    """The number of edges above which a source is heavy."""
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.agg((F.count(F.lit(1)) / F.lit(HEAVY_FACTOR * partitions)).alias("n")).scalar()


def with_out_degree(edges: DataFrame) -> DataFrame:
    """``src, dst, out_degree``: each edge with its source's out-degree.

    Edges of heavy sources stay where they are and are sent their few out-degrees instead.
    """
    degrees = out_degrees(edges)
    heavy = F.broadcast(degrees.where(F.col("out_degree") > _heavy_share(edges)))
    light = edges.join(heavy.select("src"), "src", "left_anti").join(degrees, "src")
    return light.unionByName(edges.join(heavy, "src"))


def attach_ranks(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """``src, dst, out_degree, rank``: each link with its source's current rank.

    Sources without a rank drop out. Links of heavy sources stay where they are and are sent
    the ranks of those few sources instead.
    """
    ranks = ranks.select(F.col("page").alias("src"), "rank")
    is_heavy = F.col("out_degree") > _heavy_share(links)
    heavy = links.where(is_heavy)
    heavy_ranks = ranks.join(F.broadcast(heavy.select("src").distinct()), "src", "left_semi")
    return links.where(~is_heavy).join(ranks, "src").unionByName(heavy.join(F.broadcast(heavy_ranks), "src"))


def spread_rank(ranked_links: DataFrame) -> DataFrame:
    """``page, contribution``: each link carries ``rank / out_degree`` to its target."""
    return ranked_links.select(
        F.col("dst").alias("page"), (F.col("rank") / F.col("out_degree")).alias("contribution")
    )


def contributions(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """``page, contribution`` sent along every link whose source has a rank."""
    return spread_rank(attach_ranks(links, ranks))


def keep_ranked_targets(contribs: DataFrame, ranks: DataFrame) -> DataFrame:
    """Contributions to pages that have a rank; the rest is lost."""
    return contribs.join(ranks.select("page"), "page", "left_semi")


def seed_contributions(contribs: DataFrame, ranks: DataFrame) -> DataFrame:
    """Adds a zero contribution for every ranked page, so pages without in-links remain."""
    return contribs.unionByName(ranks.select("page", F.lit(0.0).alias("contribution")))


def sum_contributions(contribs: DataFrame) -> DataFrame:
    """``page, total``: incoming rank per page, summed partially before the shuffle."""
    return contribs.groupBy("page").agg(F.sum("contribution").alias("total"))


def contribution_totals(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """``page, total``: rank received by each ranked page, 0.0 without in-links.

    Contributions are summed per target before the join back to the ranked pages, and
    the sum aggregates partially, so a target with a huge in-degree stays cheap. The
    left join from ``ranks`` both drops contributions to unranked pages and keeps
    ranked pages without in-links (at 0.0), in one join.
    """
    sums = sum_contributions(contributions(links, ranks))
    return ranks.select("page").join(sums, "page", "left").select(
        "page", F.coalesce("total", F.lit(0.0)).alias("total")
    )


def apply_damping(totals: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``page, rank``: ``q5((1 - damping) + damping * total)``."""
    return totals.select(
        "page", q5(F.lit(1.0 - damping) + F.lit(damping) * F.col("total")).alias("rank")
    )


def pagerank_step(links: DataFrame, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One synchronous update: ``page, rank`` for every page of ``ranks``."""
    return apply_damping(contribution_totals(links, ranks), damping)


def rank_deltas(old: DataFrame, new: DataFrame) -> DataFrame:
    """``page, old_rank, new_rank, delta``: pages paired by id; delta null when one side lacks it."""
    o = old.select("page", F.col("rank").alias("old_rank"))
    n = new.select("page", F.col("rank").alias("new_rank"))
    return o.join(n, "page", "full").select(
        "page", "old_rank", "new_rank", F.abs(F.col("new_rank") - F.col("old_rank")).alias("delta")
    )


def check_convergence(deltas: DataFrame, tol: float = 0.5) -> DataFrame:
    """``pages, settled, converged``: converged when every page moved strictly less than ``tol``.

    A page missing on one side is never settled; no pages at all counts as converged.
    """
    agg = deltas.agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("delta") < F.lit(float(tol))).alias("settled"),
    )
    return agg.select("pages", "settled", (F.col("settled") == F.col("pages")).alias("converged"))


def graph_profile(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row of edge-list counts: lines, malformed lines, edges, duplicates, self-loops,
    ranked and target pages, edges to unranked pages, ranked pages without in-links."""
    tok = lines.select(F.size(tokens(line)).alias("_k"))
    line_counts = tok.agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_k") != 2).alias("malformed_lines")
    )
    edges = parse_link_lines(lines, line)
    # Per distinct (src, dst): multiplicity; aggregated partially before the shuffle.
    # Stored once, as several counts read them.
    path = scratch_path(lines.sparkSession, "link-pairs")
    edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m")).write.parquet(path)
    pairs = lines.sparkSession.read.parquet(path)
    edge_counts = pairs.agg(
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("edges"),
        F.count(F.lit(1)).alias("distinct_edges"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("m"))), F.lit(0)).cast("bigint").alias("self_loops"),
    )
    srcs = pairs.select(F.col("src").alias("page")).distinct().withColumn("is_src", F.lit(True))
    # In-links per target page, then marked with whether it is a source.
    dsts = pairs.groupBy(F.col("dst").alias("page")).agg(F.sum("m").alias("ins"))
    pages = srcs.join(dsts, "page", "full")
    page_counts = pages.agg(
        F.count_if(F.col("is_src").isNotNull()).alias("ranked_pages"),
        F.count_if(F.col("ins").isNotNull()).alias("target_pages"),
        F.coalesce(F.sum(F.when(F.col("is_src").isNull(), F.col("ins"))), F.lit(0)).cast("bigint").alias("edges_to_unranked"),
        F.count_if(F.col("is_src").isNotNull() & F.col("ins").isNull()).alias("ranked_without_inlinks"),
    )
    # Each block is one row; the edge and page blocks join the line counts as scalar subqueries.
    e, p = edge_counts, page_counts
    return line_counts.select(
        "lines",
        "malformed_lines",
        e.select("edges").scalar().alias("edges"),
        e.select("distinct_edges").scalar().alias("distinct_edges"),
        e.select((F.col("edges") - F.col("distinct_edges")).alias("d")).scalar().alias("duplicate_edges"),
        e.select("self_loops").scalar().alias("self_loops"),
        p.select("ranked_pages").scalar().alias("ranked_pages"),
        p.select("target_pages").scalar().alias("target_pages"),
        p.select("edges_to_unranked").scalar().alias("edges_to_unranked"),
        p.select("ranked_without_inlinks").scalar().alias("ranked_without_inlinks"),
    )
