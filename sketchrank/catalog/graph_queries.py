"""Queries over the raw edge list (``link_lines``) and saved ranks (``rank_snapshots``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchrank.catalog.sql_rules import EDGES, q5
from sketchrank.config import scratch_path
from sketchrank.functions.numeric import fixed5
from sketchrank.operators import graph
from sketchrank.operators.ordering import top_n
from sketchrank.plans import pagerank as pr
from sketchrank.sources.ranks import snapshot_step
from sketchrank.sources.sinks import numbered_lines, write_lines
from sketchrank.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_lines")


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.parse_link_lines(_lines(spark, tables_dir))


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rank_snapshots")


def parse_link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst`` from every line with exactly two tokens."""
    return _edges(spark, tables_dir)


PARSE_LINK_LINES_SQL = EDGES


def malformed_link_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines without exactly two tokens, with their token count."""
    return graph.malformed_link_lines(_lines(spark, tables_dir))


MALFORMED_LINK_LINES_SQL = """
SELECT line, CAST(len(regexp_extract_all(line, '[^ \\t\\n\\r\\f\\v]+')) AS INTEGER) AS tokens
FROM link_lines WHERE len(regexp_extract_all(line, '[^ \\t\\n\\r\\f\\v]+')) <> 2
"""


def build_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source page's targets as a sorted list, repeats kept (stored once for reuse)."""
    adjacency = graph.build_adjacency(_edges(spark, tables_dir))
    path = scratch_path(spark, "adjacency")
    adjacency.write.parquet(path)
    return spark.read.parquet(path)


BUILD_ADJACENCY_SQL = f"""
SELECT src, list_sort(list(dst)) AS links FROM ({EDGES}) GROUP BY src
"""


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges leaving each source page."""
    return graph.out_degrees(_edges(spark, tables_dir))


OUT_DEGREES_SQL = f"SELECT src, count(*) AS out_degree FROM ({EDGES}) GROUP BY src"


def init_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starting rank 1.0 for every page with out-links."""
    return graph.init_ranks(_edges(spark, tables_dir))


INIT_RANKS_SQL = f"SELECT DISTINCT src AS page, 1.0::DOUBLE AS rank FROM ({EDGES})"


def inlink_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-links per target page and whether it is itself a source."""
    return graph.inlink_counts(_edges(spark, tables_dir))


INLINK_COUNTS_SQL = f"""
WITH e AS ({EDGES})
SELECT dst AS page, count(*) AS inlinks, bool_or(dst IN (SELECT src FROM e)) AS ranked
FROM e GROUP BY dst
"""


def pages_without_inlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked pages that no edge points to."""
    return graph.pages_without_inlinks(_edges(spark, tables_dir))


PAGES_WITHOUT_INLINKS_SQL = f"""
WITH e AS ({EDGES}) SELECT src AS page FROM e EXCEPT SELECT dst FROM e
"""


def unranked_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets without out-links of their own, with their in-link counts."""
    return graph.unranked_targets(_edges(spark, tables_dir))


UNRANKED_TARGETS_SQL = f"""
WITH e AS ({EDGES})
SELECT dst AS page, count(*) AS inlinks FROM e WHERE dst NOT IN (SELECT src FROM e) GROUP BY dst
"""


def link_graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row summarizing the edge list."""
    return graph.graph_profile(_lines(spark, tables_dir))


LINK_GRAPH_PROFILE_SQL = f"""
WITH e AS ({EDGES}), s AS (SELECT DISTINCT src AS p FROM e), t AS (SELECT DISTINCT dst AS p FROM e)
SELECT
  (SELECT count(*) FROM link_lines) AS lines,
  (SELECT count(*) FROM link_lines WHERE len(regexp_extract_all(line, '[^ \\t\\n\\r\\f\\v]+')) <> 2) AS malformed_lines,
  (SELECT count(*) FROM e) AS edges,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS distinct_edges,
  (SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS duplicate_edges,
  (SELECT count(*) FROM e WHERE src = dst) AS self_loops,
  (SELECT count(*) FROM s) AS ranked_pages,
  (SELECT count(*) FROM t) AS target_pages,
  (SELECT count(*) FROM e WHERE dst NOT IN (SELECT p FROM s)) AS edges_to_unranked,
  (SELECT count(*) FROM s WHERE p NOT IN (SELECT p FROM t)) AS ranked_without_inlinks
"""


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.with_out_degree(_edges(spark, tables_dir))


def contribution_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each saved page receives in one step from the oldest saved ranks, before damping."""
    return graph.contribution_totals(_links(spark, tables_dir), snapshot_step(_snapshots(spark, tables_dir), "min"))


_OLDEST_RANKS_SQL = """
SELECT trim(page) AS page, rank FROM rank_snapshots WHERE step = (SELECT min(step) FROM rank_snapshots)
"""
_CONTRIBUTIONS_SQL = f"""
WITH e AS ({EDGES}), d AS (SELECT src, count(*) AS od FROM e GROUP BY src), r AS ({_OLDEST_RANKS_SQL}),
c AS (SELECT e.dst AS page, sum(r.rank / d.od) AS total FROM e JOIN d ON e.src = d.src JOIN r ON r.page = e.src GROUP BY e.dst)
SELECT r.page, coalesce(c.total, 0.0) AS total FROM r LEFT JOIN c ON r.page = c.page
"""

CONTRIBUTION_TOTALS_SQL = _CONTRIBUTIONS_SQL


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One update of the oldest saved ranks over the current edge list."""
    return graph.pagerank_step(_links(spark, tables_dir), snapshot_step(_snapshots(spark, tables_dir), "min"))


PAGERANK_STEP_SQL = f"""
SELECT page, {q5("0.15 + 0.85 * total")} AS rank FROM ({_CONTRIBUTIONS_SQL})
"""


def rank_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute change per page between the oldest and newest saved steps."""
    s = _snapshots(spark, tables_dir)
    return graph.rank_deltas(snapshot_step(s, "min"), snapshot_step(s, "max"))


RANK_DELTAS_SQL = """
WITH o AS (SELECT trim(page) AS page, rank FROM rank_snapshots WHERE step = (SELECT min(step) FROM rank_snapshots)),
     n AS (SELECT trim(page) AS page, rank FROM rank_snapshots WHERE step = (SELECT max(step) FROM rank_snapshots))
SELECT coalesce(o.page, n.page) AS page, o.rank AS old_rank, n.rank AS new_rank, abs(n.rank - o.rank) AS delta
FROM o FULL JOIN n ON o.page = n.page
"""


def check_convergence(spark: SparkSession, tables_dir: str, tol: float = 0.5) -> DataFrame:
    """Whether the two saved steps show convergence at ``tol``: ``pages, settled, converged``."""
    s = _snapshots(spark, tables_dir)
    return graph.check_convergence(graph.rank_deltas(snapshot_step(s, "min"), snapshot_step(s, "max")), tol)


CHECK_CONVERGENCE_SQL = f"""
SELECT count(*) AS pages, CAST(coalesce(count_if(delta < 0.5), 0) AS BIGINT) AS settled,
       count(*) = coalesce(count_if(delta < 0.5), 0) AS converged
FROM ({RANK_DELTAS_SQL})
"""


def rank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest saved ranks as ``page,rank`` lines with five decimals, numbered by page."""
    ranks = snapshot_step(_snapshots(spark, tables_dir), "max")
    lines = numbered_lines(ranks, F.concat_ws(",", F.col("page"), fixed5("rank")), ["page"])
    write_lines(lines, scratch_path(spark, "rank-lines"))
    return lines


RANK_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY page COLLATE C) AS INTEGER) AS position,
       page || ',' || printf('%.5f', {q5("coalesce(rank, 0.0)")}) AS line
FROM (SELECT trim(page) AS page, rank FROM rank_snapshots WHERE step = (SELECT max(step) FROM rank_snapshots))
"""


def _run(spark: SparkSession, tables_dir: str, **kw) -> pr.RunResult:
    return pr.pagerank(_edges(spark, tables_dir), **kw)


def pagerank(spark: SparkSession, tables_dir: str, tol: float = 0.5, max_iter: int = 100) -> DataFrame:
    """Ranks of every page with out-links, iterated to convergence.

    Each step's ranks are also written as ``page,rank`` text under a fresh folder in the
    checkpoint directory.
    """
    result = _run(spark, tables_dir, tol=tol, max_iter=max_iter, ranks_output=scratch_path(spark, "ranks"))
    return result.ranks.select(
        "page", "rank",
        F.lit(result.iterations).cast("int").alias("iterations"),
        F.lit(result.converged).alias("converged"),
    )


def top_ranked_pages(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` highest-ranked pages after convergence, ties by page."""
    ranks = _run(spark, tables_dir).ranks
    return top_n(ranks, n, [F.col("rank").desc(), F.col("page").asc()]).select("position", "page", "rank")


def pagerank_top_movers(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` pages whose rank changed most from the first to the last step, with their in-links."""
    edges = _edges(spark, tables_dir)
    order = [F.abs("change").desc(), F.col("page").asc()]
    # Only n rows, so they can be sent to the edges.
    top = F.broadcast(top_n(pr.rank_changes(edges), n, order))
    inlinks = edges.join(top.select(F.col("page").alias("dst")), "dst").groupBy("dst").agg(F.count("*").alias("inlinks"))
    return top.join(inlinks, F.col("page") == F.col("dst"), "left").select(
        "position", "page", "first_rank", "last_rank", "change", F.coalesce("inlinks", F.lit(0)).alias("inlinks"))


def pagerank_convergence_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step: the largest rank change and the pages that moved less than the tolerance."""
    result = _run(spark, tables_dir)
    # One row per step (at most max_iter), gathered from each step's one-row statistics.
    rows = [(h.step, h.max_delta, h.settled) for h in result.history]
    return spark.createDataFrame(rows, "step int, max_delta double, settled bigint")


def pagerank_fixed_steps(spark: SparkSession, tables_dir: str, steps: int = 5) -> DataFrame:
    """Ranks after exactly ``steps`` updates."""
    return pr.pagerank_fixed_steps(_edges(spark, tables_dir), steps)


def pagerank_resume(spark: SparkSession, tables_dir: str, tol: float = 0.5, max_step: int = 100) -> DataFrame:
    """Continue a stopped run from the saved ranks; new steps are saved under a fresh folder."""
    result = pr.pagerank_resume(
        _edges(spark, tables_dir), _snapshots(spark, tables_dir), tol=tol, max_step=max_step,
        save_to=scratch_path(spark, "resumed-ranks"),
    )
    return result.ranks.select(
        "page", "rank",
        F.lit(result.iterations).cast("int").alias("iterations"),
        F.lit(result.converged).alias("converged"),
    )


def rank_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ranked page of the current edge list: its newest saved rank, its converged rank
    now, and the difference (null when the page was not saved)."""
    saved = snapshot_step(_snapshots(spark, tables_dir), "max").groupBy("page").agg(
        F.max("rank").alias("saved_rank")
    )
    current = _run(spark, tables_dir).ranks
    return current.join(saved, "page", "left").select(
        "page", "saved_rank", "rank", (F.col("rank") - F.col("saved_rank")).alias("drift")
    )


def _unrolled_steps_sql(steps: int, start: list[str] | None = None) -> str:
    """DuckDB CTEs ``r0`` .. ``r<steps>``: the ranks after each step, and ``s``: all of them.

    ``start`` replaces the definition of ``r0`` (rank 1 for every source) with CTEs that
    end in ``r0``.
    """
    parts = [
        f"e AS ({EDGES})",
        "d AS (SELECT src, count(*) AS od FROM e GROUP BY src)",
        *(start or ["r0 AS MATERIALIZED (SELECT src AS page, 1.0e0 AS rank FROM d)"]),
    ]
    for i in range(1, steps + 1):
        parts.append(
            f"r{i} AS MATERIALIZED (SELECT r.page, {q5('0.15e0 + 0.85e0 * coalesce(c.total, 0.0e0)')} AS rank "
            f"FROM r{i - 1} r LEFT JOIN (SELECT e.dst AS page, sum(p.rank / d.od) AS total "
            f"FROM e JOIN d ON e.src = d.src JOIN r{i - 1} p ON p.page = e.src GROUP BY e.dst) c "
            f"ON r.page = c.page)"
        )
    union = " UNION ALL ".join(f"SELECT {i} AS step, page, rank FROM r{i}" for i in range(steps + 1))
    parts.append(f"s AS ({union})")
    return "WITH " + ",\n".join(parts)


_CONVERGENCE_SQL = """,
h AS (SELECT n.step, max(abs(n.rank - o.rank)) AS max_delta,
             CAST(count_if(abs(n.rank - o.rank) < 0.5e0) AS BIGINT) AS settled, count(*) AS pages
      FROM s n JOIN s o ON n.page = o.page AND o.step = n.step - 1 GROUP BY n.step),
pick AS (SELECT coalesce(min(step) FILTER (WHERE settled = pages),
                         CASE WHEN (SELECT count(*) FROM r0) = 0 THEN 1 ELSE 100 END) AS it,
                coalesce(bool_or(settled = pages), (SELECT count(*) FROM r0) = 0) AS conv FROM h),
final AS (SELECT s.page, s.rank, CAST(pick.it AS INTEGER) AS iterations, pick.conv AS converged
          FROM s, pick WHERE s.step = pick.it)
"""

PAGERANK_FIXED_STEPS_SQL = _unrolled_steps_sql(5) + "\nSELECT page, rank FROM r5"

PAGERANK_SQL = _unrolled_steps_sql(100) + _CONVERGENCE_SQL + "SELECT * FROM final"

PAGERANK_CONVERGENCE_HISTORY_SQL = (
    _unrolled_steps_sql(100) + _CONVERGENCE_SQL
    + "SELECT CAST(g.step AS INTEGER) AS step, h.max_delta, coalesce(h.settled, 0) AS settled "
    + "FROM (SELECT range AS step FROM range(1, 101)) g LEFT JOIN h ON h.step = g.step, pick "
    + "WHERE g.step <= pick.it"
)

TOP_RANKED_PAGES_SQL = (
    _unrolled_steps_sql(100) + _CONVERGENCE_SQL
    + "SELECT CAST(row_number() OVER (ORDER BY rank DESC, page COLLATE C) AS INTEGER) AS position, page, rank "
    + "FROM final QUALIFY position <= 20"
)

PAGERANK_TOP_MOVERS_SQL = (
    _unrolled_steps_sql(100) + _CONVERGENCE_SQL
    + f""", m AS (SELECT f.page, r1.rank AS first_rank, f.rank AS last_rank, {q5("f.rank - r1.rank")} AS change
              FROM final f JOIN r1 ON f.page = r1.page)
SELECT CAST(row_number() OVER (ORDER BY abs(change) DESC, page COLLATE C) AS INTEGER) AS position, page, first_rank,
       last_rank, change, (SELECT count(*) FROM e WHERE e.dst = m.page) AS inlinks
FROM m QUALIFY position <= 20"""
)

_RESUME_START = [
    "saved AS (SELECT trim(k.page) AS page, k.rank, k.step FROM rank_snapshots k JOIN d ON trim(k.page) = d.src)",
    "per_step AS (SELECT step, count(DISTINCT page) AS n FROM saved GROUP BY step)",
    "st AS (SELECT coalesce(max(step) FILTER (WHERE n = (SELECT count(*) FROM d)), "
    "(SELECT max(step) FROM rank_snapshots), 0) AS st FROM per_step)",
    "r0 AS MATERIALIZED (SELECT d.src AS page, coalesce(x.rank, 1.0e0) AS rank FROM d LEFT JOIN "
    "(SELECT page, max(rank) AS rank FROM saved WHERE step = (SELECT st FROM st) GROUP BY page) x ON x.page = d.src)",
]

PAGERANK_RESUME_SQL = _unrolled_steps_sql(100, _RESUME_START) + """,
h AS (SELECT n.step, CAST(count_if(abs(n.rank - o.rank) < 0.5e0) AS BIGINT) AS settled, count(*) AS pages
      FROM s n JOIN s o ON n.page = o.page AND o.step = n.step - 1 GROUP BY n.step),
pick AS (SELECT coalesce(min(h.step) FILTER (WHERE settled = pages AND h.step + st.st <= 100), 100 - st.st) AS it,
                coalesce(bool_or(settled = pages AND h.step + st.st <= 100), false) AS conv, st.st
         FROM h, st GROUP BY st.st)
SELECT s.page, s.rank, CAST(pick.it + pick.st AS INTEGER) AS iterations, pick.conv AS converged
FROM s, pick WHERE s.step = pick.it
"""

RANK_DRIFT_SQL = _unrolled_steps_sql(100) + _CONVERGENCE_SQL + """,
nw AS (SELECT trim(page) AS page, max(rank) AS saved_rank FROM rank_snapshots
       WHERE step = (SELECT max(step) FROM rank_snapshots) GROUP BY 1)
SELECT f.page, nw.saved_rank, f.rank, f.rank - nw.saved_rank AS drift FROM final f LEFT JOIN nw ON f.page = nw.page
"""
