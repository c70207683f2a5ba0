"""Iterative PageRank to convergence, from scratch or resumed from saved ranks.

Layout, chosen once and reused by every step:

* Links ``src, dst, out_degree`` are stored once as a table bucketed by ``src``, and every
  step's ranks as a table bucketed by ``page``. Their number of buckets follows the number of
  links, and the steps shuffle into as many partitions, whatever the session's setting: a
  step is short, so with many small buckets most of its time would go into tasks and files.
  The join of links with ranks and the join of ranks with the summed contributions then
  need no exchange: only the per-target sums move. (A checkpoint would not do: under
  adaptive execution it forgets the partitioning, and the links would be shuffled again
  in every step.)
* Sources with a very large out-degree would make one partition hold a large share of
  all links. Their links are split off and spread evenly; the ranks of those few
  sources are broadcast to them. Their number is bounded by construction (at most
  ``HEAVY_FACTOR * partitions``), so the broadcast has a proven size bound.
* Contributions are summed per target with partial aggregation, so a target with a huge
  in-degree (a hub) is combined inside each task before the shuffle.
* Every step's ranks are written to the shared checkpoint folder: the plan does not
  grow with the number of steps and a lost executor re-reads the written step instead of
  recomputing earlier steps. Once a step is stored, the one before it is deleted, so a run
  never holds more than two. Only one small row of step statistics reaches the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sketchrank.config import remove_scratch, scratch_path
from sketchrank.functions.numeric import q5
from sketchrank.operators.graph import DAMPING, HEAVY_FACTOR, out_degrees
from sketchrank.sources.sinks import write_ranks

#: Links for each bucket; small graphs have a bucket for each core.
BUCKET_LINKS = 1_000_000


@contextmanager
def shuffling_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Shuffle into so many partitions meanwhile, so that results fit tables with as many buckets."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


class BucketedTables:
    """Tables bucketed by one column, stored under a fresh folder of the checkpoint
    directory and registered in the session catalog under unique names."""

    def __init__(self, spark: SparkSession, buckets: int):
        self.spark = spark
        self.buckets = buckets
        self.root = scratch_path(spark, "pagerank")
        self.names: list[str] = []

    def save(self, df: DataFrame, key: str, label: str, repartition: bool = True) -> DataFrame:
        """Write ``df`` bucketed by ``key``; ``repartition=False`` when ``df`` is already
        hash-partitioned by ``key`` (each task then writes its own buckets)."""
        name = f"sketchrank_{label}_{uuid.uuid4().hex}"
        out = df.repartition(self.buckets, key) if repartition else df
        (
            out.write.bucketBy(self.buckets, key)
            .sortBy(key)
            .option("path", f"{self.root}/{name}")
            .saveAsTable(name)
        )
        self.names.append(name)
        return self.spark.table(name)

    def save_plain(self, df: DataFrame, label: str) -> DataFrame:
        path = f"{self.root}/{label}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def release(self, label: str, keep: int = 1) -> None:
        """Drop all but the newest ``keep`` tables saved under ``label``, with their files;
        tables of other labels, such as the links, are kept."""
        mine = [n for n in self.names if n.startswith(f"sketchrank_{label}_")]
        drop = mine[: max(0, len(mine) - keep)]
        for name in drop:
            self.spark.sql(f"DROP TABLE IF EXISTS `{name}`")
            remove_scratch(self.spark, f"{self.root}/{name}")
        self.names = [n for n in self.names if n not in drop]


@dataclass
class LinkLayout:
    """Links prepared once for many steps."""

    light: DataFrame  # src, dst, out_degree; bucketed by src
    heavy: DataFrame | None  # src, dst, out_degree of heavy sources, evenly spread
    heavy_sources: DataFrame | None  # src of heavy sources (bounded size)
    pages: DataFrame  # page: every source, bucketed like ``light``
    partitions: int
    n_pages: int
    store: BucketedTables


@dataclass
class StepStats:
    step: int
    max_delta: float | None
    settled: int
    pages: int


@dataclass
class RunResult:
    ranks: DataFrame  # page, rank
    iterations: int
    converged: bool
    history: list[StepStats] = field(default_factory=list)


def prepare_links(edges: DataFrame, partitions: int | None = None) -> LinkLayout:
    """Build and store the link layout from ``src, dst`` edges."""
    spark = edges.sparkSession
    store = BucketedTables(spark, partitions or 1)
    edges = store.save_plain(edges.select("src", "dst"), "edges")  # lines are taken apart once
    n_edges = edges.count()
    n = store.buckets = partitions or max(spark.sparkContext.defaultParallelism, n_edges // BUCKET_LINKS)
    with shuffling_into(spark, n):
        return _lay_out(edges, n_edges, store)


def _lay_out(edges: DataFrame, n_edges: int, store: BucketedTables) -> LinkLayout:
    n = store.buckets
    degrees = store.save(out_degrees(edges), "src", "degrees", repartition=False)
    n_pages = degrees.count()
    threshold = max(1, n_edges // (HEAVY_FACTOR * n))
    heavy_degrees = degrees.where(F.col("out_degree") > threshold)
    if heavy_degrees.limit(1).count() > 0:
        # At most HEAVY_FACTOR * n sources can each hold more than 1 / (HEAVY_FACTOR * n)
        # of the edges, so this table is small by construction and safe to broadcast.
        # Heavy sources are split off before any join on src, so no join ever gathers
        # one of them in a single task.
        heavy_degrees = store.save_plain(heavy_degrees, "heavy-sources")
        hb = F.broadcast(heavy_degrees)
        heavy = store.save_plain(edges.join(hb, "src").repartition(n), "heavy-links")
        heavy_sources = heavy_degrees.select("src")
        light_edges = edges.join(hb.select("src"), "src", "left_anti")
    else:
        heavy, heavy_sources, light_edges = None, None, edges
    # One shuffle of the edges: by src, the bucketing of ``degrees``, so the join adds none
    # and the bucketed write needs no second shuffle.
    light = store.save(light_edges.repartition(n, "src").join(degrees, "src"), "src", "links", repartition=False)
    pages = degrees.select(F.col("src").alias("page"))
    return LinkLayout(light, heavy, heavy_sources, pages, n, n_pages, store)


def along_links(layout: LinkLayout, scores: DataFrame) -> DataFrame:
    """``page, score, out_degree``: every link's target with its source's score and out-degree.

    ``scores`` has ``page`` and ``score``, bucketed by page.
    """
    r, columns = scores.select(F.col("page").alias("src"), "score"), [F.col("dst").alias("page"), "score", "out_degree"]
    sent = layout.light.join(r.hint("shuffle_hash"), "src").select(*columns)  # spares sorting the links in every step
    if layout.heavy is None:
        return sent
    # Scores of the heavy sources only: at most HEAVY_FACTOR * partitions rows.
    heavy_scores = r.join(layout.heavy_sources, "src")
    return sent.unionByName(layout.heavy.join(F.broadcast(heavy_scores), "src").select(*columns))


def step(layout: LinkLayout, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``page, rank, old_rank``: one update of ``ranks`` (bucketed by page)."""
    contrib = along_links(layout, ranks.withColumnRenamed("rank", "score")).select(
        "page", (F.col("score") / F.col("out_degree")).alias("c"))
    totals = contrib.groupBy("page").agg(F.sum("c").alias("total"))
    new = ranks.join(totals.hint("shuffle_hash"), "page", "left").select(
        "page",
        q5(F.lit(1.0 - damping) + F.lit(damping) * F.coalesce(F.col("total"), F.lit(0.0))).alias("rank"),
        F.col("rank").alias("old_rank"),
    )
    return new


def _stats(stepped: DataFrame, step_no: int, tol: float) -> StepStats:
    """One row of statistics from the written step (a scan of one small table)."""
    delta = F.abs(F.col("rank") - F.col("old_rank"))
    row = stepped.agg(
        F.max(delta).alias("m"),
        F.count_if(delta < F.lit(float(tol))).alias("s"),
        F.count(F.lit(1)).alias("p"),
    ).first()
    return StepStats(step_no, row["m"], int(row["s"]), int(row["p"]))


def iterate(
    layout: LinkLayout,
    start: DataFrame,
    first_step: int = 1,
    damping: float = DAMPING,
    tol: float = 0.5,
    max_step: int = 100,
    test_convergence: bool = True,
    ranks_output: str | None = None,
    on_step=None,
) -> RunResult:
    """Run steps ``first_step..max_step`` from ``start`` ranks (``page, rank`` over all pages).

    Stops after the first step in which every page moved strictly less than ``tol``
    (when ``test_convergence``). Each step's ranks are written as a bucketed table in
    the checkpoint folder; with ``ranks_output`` they are also written as ``page,rank``
    text under ``step=<n>``; ``on_step(step_no, ranks)`` lets callers save them
    elsewhere. An exception in a step propagates: a failed step is never reported as
    converged.
    """
    with shuffling_into(layout.store.spark, layout.partitions):
        return _iterate(layout, start, first_step, damping, tol, max_step, test_convergence, ranks_output, on_step)


def _iterate(layout: LinkLayout, start: DataFrame, first_step: int, damping: float, tol: float, max_step: int,
             test_convergence: bool, ranks_output: str | None, on_step) -> RunResult:
    store = layout.store
    ranks = store.save(start.select("page", "rank"), "page", "ranks")
    history: list[StepStats] = []
    converged = False
    step_no = first_step - 1
    for step_no in range(first_step, max_step + 1):
        # The step's output is already hash-partitioned by page (the join with the sums).
        stepped = store.save(step(layout, ranks, damping), "page", "ranks", repartition=False)
        stats = _stats(stepped, step_no, tol)
        if stats.pages != layout.n_pages:
            raise RuntimeError(
                f"step {step_no} produced {stats.pages} ranks for {layout.n_pages} pages"
            )
        history.append(stats)
        ranks = stepped.select("page", "rank")
        store.release("ranks", keep=1)
        if ranks_output:
            # A step that failed halfway left no more than temporary files in its folder.
            write_ranks(ranks, f"{ranks_output.rstrip('/')}/step={step_no}", "errorifexists" if first_step == 1 else "append")
        if on_step is not None:
            on_step(step_no, ranks)
        if test_convergence and stats.settled == stats.pages:
            converged = True
            break
    return RunResult(ranks, step_no, converged, history)


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tol: float = 0.5,
    max_iter: int = 100,
    ranks_output: str | None = None,
    partitions: int | None = None,
) -> RunResult:
    """Rank every source page from rank 1, until convergence or ``max_iter`` steps."""
    layout = prepare_links(edges, partitions)
    start = layout.pages.withColumn("rank", F.lit(1.0))
    result = iterate(layout, start, 1, damping, tol, max_iter, True, ranks_output)
    return result


def pagerank_fixed_steps(edges: DataFrame, steps: int, damping: float = DAMPING, partitions: int | None = None) -> DataFrame:
    """``page, rank`` after exactly ``steps`` updates, with no convergence test."""
    layout = prepare_links(edges, partitions)
    start = layout.pages.withColumn("rank", F.lit(1.0))
    return iterate(layout, start, 1, damping, max_step=steps, test_convergence=False).ranks


def rank_changes(edges: DataFrame, damping: float = DAMPING, tol: float = 0.5, max_iter: int = 100) -> DataFrame:
    """``page, first_rank, last_rank, change`` from the first step to the last one of a converged run."""
    layout, first = prepare_links(edges), []

    def keep_first(step_no: int, ranks: DataFrame) -> None:
        if step_no == 1:
            first.append(layout.store.save_plain(ranks.toDF("page", "first_rank"), "first-ranks"))

    start = layout.pages.withColumn("rank", F.lit(1.0))
    last = iterate(layout, start, 1, damping, tol, max_iter, on_step=keep_first).ranks
    change = q5(F.col("last_rank") - F.col("first_rank")).alias("change")
    return last.toDF("page", "last_rank").join(first[0], "page").select("page", "first_rank", "last_rank", change)


def resume_start(layout: LinkLayout, snapshots: DataFrame) -> tuple[DataFrame, int]:
    """Starting ranks and step number for a resumed run.

    ``snapshots`` holds ``page, rank, step`` (page ids trimmed). The newest step that ranks
    every current page is used; if none does, the newest step with missing pages at 1.
    Saved pages that are not current sources are ignored. With no snapshot at all the
    run starts from rank 1 at step 0.
    """
    saved = snapshots.join(layout.pages, "page")  # only current pages
    per_step = saved.groupBy("step").agg(F.countDistinct("page").alias("n"))
    complete = per_step.agg(F.max(F.when(F.col("n") == F.lit(layout.n_pages), F.col("step")))).first()[0]
    newest = snapshots.agg(F.max("step")).first()[0]  # it may rank no current page at all
    start_step = complete if complete is not None else newest
    if start_step is None:
        return layout.pages.withColumn("rank", F.lit(1.0)), 0
    chosen = saved.where(F.col("step") == F.lit(start_step)).groupBy("page").agg(
        F.max("rank").alias("rank")
    )
    start = layout.pages.join(chosen, "page", "left").select(
        "page", F.coalesce("rank", F.lit(1.0)).alias("rank")
    )
    return start, int(start_step)


def pagerank_resume(
    edges: DataFrame,
    snapshots: DataFrame,
    damping: float = DAMPING,
    tol: float = 0.5,
    max_step: int = 100,
    save_to: str | None = None,
    partitions: int | None = None,
    ranks_output: str | None = None,
) -> RunResult:
    """Continue a stopped run from its saved ranks until convergence or ``max_step``.

    ``snapshots``: ``page, rank, step``. With ``save_to``, every new step is appended as
    a ``step=<n>`` partition of a Parquet table there; passing the union of the
    given snapshots and that table to a later call resumes again. With ``ranks_output``, new
    steps are also written as ``page,rank`` text under ``step=<n>``.
    """
    from sketchrank.functions.stats_typing import trimmed

    layout = prepare_links(edges, partitions)
    snaps = snapshots.select(trimmed("page").alias("page"), "rank", "step")
    start, start_step = resume_start(layout, snaps)

    def save(step_no: int, ranks: DataFrame) -> None:
        if save_to:
            ranks.write.mode("overwrite").parquet(f"{save_to.rstrip('/')}/step={step_no}")

    return iterate(layout, start, start_step + 1, damping, tol, max_step, True, ranks_output, save)
