"""PageRank variant: edge parsing, single steps, convergence, resume and skew handling."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from sketchrank.config import child_names
from sketchrank.operators import graph
from sketchrank.plans import pagerank as pr
from sketchrank.sources import read_edge_lines, read_ranks, write_ranks
from sketchrank.sources.tables import read_table
from tests.conftest import tables
from tests.fixtures import EDGE_STEPS, EDGES_TEXT, write_text


@pytest.fixture()
def edges(spark, workdir):
    return graph.parse_link_lines(read_edge_lines(spark, write_text(workdir, "edges.txt", EDGES_TEXT)))


def ranks_of(df):
    return {r.page: r.rank for r in df.collect()}


def test_gzip_edges_are_read_and_spread(spark, workdir):
    path = os.path.join(workdir, "edges.txt.gz")
    with gzip.open(path, "wt") as f:
        f.write(EDGES_TEXT + "only-one-token\n\n  \t a\tb \r\nx y z\n")
    lines = read_edge_lines(spark, path, partitions=3)
    assert lines.rdd.getNumPartitions() == 3
    e = graph.parse_link_lines(lines)
    assert e.count() == 10
    bad = sorted((r.line, r.tokens) for r in graph.malformed_link_lines(lines).collect())
    assert bad == [("", 0), ("only-one-token", 1), ("x y z", 3)]


def test_parse_and_malformed_account_for_every_line(spark):
    lines = read_table(spark, tables("sf0.01"), "link_lines")
    assert graph.parse_link_lines(lines).count() + graph.malformed_link_lines(lines).count() == lines.count()


def test_degrees_and_initial_ranks(edges):
    assert {r.src: r.out_degree for r in graph.out_degrees(edges).collect()} == {"a": 3, "b": 3, "c": 2, "d": 1}
    assert ranks_of(graph.init_ranks(edges)) == {"a": 1.0, "b": 1.0, "c": 1.0, "d": 1.0}
    adj = {r.src: r.links for r in graph.build_adjacency(edges).collect()}
    assert adj["b"] == ["a", "c", "c"]


def test_single_steps_match_the_table(edges):
    links = graph.with_out_degree(edges)
    ranks = graph.init_ranks(edges)
    for step in range(1, 5):
        ranks = graph.pagerank_step(links, ranks)
        assert ranks_of(ranks) == pytest.approx(EDGE_STEPS[step], abs=1e-9)


@pytest.mark.parametrize("tol,steps,converged,max_iter", [(0.5, 3, True, 100), (0.1, 4, True, 100), (0.5, 2, False, 2)])
def test_convergence(edges, tol, steps, converged, max_iter):
    result = pr.pagerank(edges, tol=tol, max_iter=max_iter)
    assert (result.iterations, result.converged) == (steps, converged)
    assert ranks_of(result.ranks) == pytest.approx(EDGE_STEPS[steps], abs=1e-9)


def test_heavy_sources_give_the_same_ranks(edges, monkeypatch):
    light = ranks_of(pr.pagerank(edges, tol=0.1).ranks)
    monkeypatch.setattr(pr, "HEAVY_FACTOR", 10)  # every source becomes heavy on this graph
    layout = pr.prepare_links(edges, partitions=2)
    assert layout.heavy is not None
    heavy = pr.iterate(layout, layout.pages.withColumn("rank", F.lit(1.0)), tol=0.1)
    assert ranks_of(heavy.ranks) == pytest.approx(light, abs=1e-9)


def brute_force(edge_list, tol=0.5, max_iter=100, steps=None):
    out = {}
    for s, d in edge_list:
        out.setdefault(s, []).append(d)
    ranks = {p: 1.0 for p in out}
    import math

    for i in range(1, (steps or max_iter) + 1):
        total = {p: 0.0 for p in ranks}
        for s, targets in out.items():
            for d in targets:
                if d in total:
                    total[d] += ranks[s] / len(targets)
        new = {p: math.floor((0.15 + 0.85 * total[p]) * 100000 + 0.500001) / 100000 for p in ranks}
        done = all(abs(new[p] - ranks[p]) < tol for p in ranks)
        ranks = new
        if steps is None and done:
            return ranks, i, True
    return ranks, (steps or max_iter), False


def test_matches_brute_force_on_link_lines(spark):
    lines = read_table(spark, tables("sf0.01"), "link_lines")
    edges = graph.parse_link_lines(lines)
    want, steps, conv = brute_force([(r.src, r.dst) for r in edges.collect()])
    got = pr.pagerank(edges)
    assert (got.iterations, got.converged) == (steps, conv)
    g = ranks_of(got.ranks)
    assert set(g) == set(want)
    assert max(abs(g[p] - want[p]) for p in want) <= 1e-5
    assert min(g.values()) >= 0.15


def test_history_and_fixed_steps(edges):
    result = pr.pagerank(edges, tol=0.1)
    assert [h.step for h in result.history] == [1, 2, 3, 4]
    assert [round(h.max_delta, 5) for h in result.history] == [1.275, 0.54188, 0.24167, 0.06888]
    assert ranks_of(pr.pagerank_fixed_steps(edges, 2)) == pytest.approx(EDGE_STEPS[2], abs=1e-9)


def test_superseded_steps_are_deleted(spark, edges):
    layout = pr.prepare_links(edges)
    stored = set(child_names(spark, layout.store.root))
    run = pr.iterate(layout, layout.pages.withColumn("rank", F.lit(1.0)), max_step=3, test_convergence=False)
    assert run.ranks.count() == layout.n_pages
    assert len(set(child_names(spark, layout.store.root)) - stored) == 1 and stored <= set(child_names(spark, layout.store.root))


def test_resume_continues_numbering_and_is_resumable(spark, edges, workdir):
    saved = spark.createDataFrame(
        [(" a", 1.23965, 2), ("b", 0.39319, 2), ("c", 1.73312, 2), ("d", 0.15, 2), ("a", 0.85833, 1)],
        "page string, rank double, step int",
    )
    out = os.path.join(workdir, "resumed")
    result = pr.pagerank_resume(edges, saved, tol=0.1, save_to=out)
    assert (result.iterations, result.converged) == (4, True)
    assert ranks_of(result.ranks) == pytest.approx(EDGE_STEPS[4], abs=1e-9)
    again = spark.read.parquet(out).select("page", "rank", "step").unionByName(saved)
    resumed = pr.pagerank_resume(edges, again, tol=0.1)
    assert resumed.iterations == 5


def test_resume_fills_missing_pages_with_one(spark, edges):
    saved = spark.createDataFrame([("a", 1.0, 7), ("b", 1.0, 7), ("zz", 3.0, 7)], "page string, rank double, step int")
    result = pr.pagerank_resume(edges, saved, tol=0.5, max_step=8)
    assert result.iterations == 8
    assert ranks_of(result.ranks) == pytest.approx(EDGE_STEPS[1], abs=1e-9)


def test_rank_files_round_trip(spark, edges, workdir):
    out = os.path.join(workdir, "ranks")
    ranks = graph.pagerank_step(graph.with_out_degree(edges), graph.init_ranks(edges))
    write_ranks(ranks, out)
    lines = sorted(spark.read.text(out).collect())
    assert [r.value for r in lines] == ["a,0.85833", "b,0.43333", "c,2.27500", "d,0.15000"]
    assert ranks_of(read_ranks(spark, out)) == pytest.approx(EDGE_STEPS[1])


def test_deltas_and_convergence_check(spark):
    old = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "page string, rank double")
    new = spark.createDataFrame([("a", 1.2), ("c", 2.0)], "page string, rank double")
    d = graph.rank_deltas(old, new)
    assert sorted((r.page, r.delta is None) for r in d.collect()) == [("a", False), ("b", True), ("c", True)]
    row = graph.check_convergence(d, 0.5).first()
    assert (row.pages, row.settled, row.converged) == (3, 1, False)
    empty = graph.check_convergence(graph.rank_deltas(old.limit(0), new.limit(0))).first()
    assert (empty.pages, empty.settled, empty.converged) == (0, 0, True)


def test_rank_drift_compares_converged_and_saved_ranks(spark):
    from sketchrank.catalog import graph_queries

    folder = tables("sf0.001")
    drift = {r.page: r for r in graph_queries.rank_drift(spark, folder).collect()}
    ranks = ranks_of(graph_queries.pagerank(spark, folder))
    snaps = read_table(spark, folder, "rank_snapshots")
    newest = snaps.agg(F.max("step")).first()[0]
    saved = {r.page.strip(): r.rank for r in snaps.where(F.col("step") == newest).collect()}
    assert set(drift) == set(ranks)
    for p, r in drift.items():
        assert r.rank == ranks[p]
        assert r.saved_rank == saved.get(p)
        assert (r.drift is None) == (p not in saved)
        if r.drift is not None:
            assert r.drift == pytest.approx(ranks[p] - saved[p])


def test_source_with_a_third_of_all_edges(spark):
    lines = read_table(spark, tables("sf0.001"), "link_lines")
    base = [(r.src, r.dst) for r in graph.parse_link_lines(lines).collect()]
    targets = sorted({d for _, d in base})
    hot = [("hot", targets[i % len(targets)]) for i in range(len(base) // 2)]
    edge_list = base + hot + [(targets[0], "hot")]
    edges = spark.createDataFrame(edge_list, "src string, dst string").repartition(4)
    layout = pr.prepare_links(edges, partitions=4)
    assert layout.heavy is not None
    assert [r.src for r in layout.heavy_sources.collect()] == ["hot"]
    got = pr.iterate(layout, layout.pages.withColumn("rank", F.lit(1.0)))
    want, steps, conv = brute_force(edge_list)
    assert (got.iterations, got.converged) == (steps, conv)
    g = ranks_of(got.ranks)
    assert set(g) == set(want) and max(abs(g[p] - want[p]) for p in want) <= 1e-5


def test_step_parts_compose_to_the_step(spark, edges):
    links = graph.with_out_degree(edges)
    ranks = graph.init_ranks(edges)
    parts = graph.sum_contributions(
        graph.seed_contributions(graph.keep_ranked_targets(graph.spread_rank(graph.attach_ranks(links, ranks)), ranks), ranks)
    )
    assert ranks_of(graph.apply_damping(parts)) == ranks_of(graph.pagerank_step(links, ranks))
    assert ranks_of(graph.explode_links(graph.build_adjacency(edges)).transform(
        lambda l: graph.pagerank_step(l, ranks))) == pytest.approx(EDGE_STEPS[1])


def test_strict_edge_reading_fails_on_a_bad_line(spark, workdir):
    from sketchrank.sources import read_edges

    path = write_text(workdir, "bad-edges.txt", EDGES_TEXT + "one-token\n")
    assert read_edges(spark, path).count() == 9
    with pytest.raises(Exception):
        read_edges(spark, path, strict=True).collect()


def test_resume_on_saved_snapshots_matches_model(spark):
    import math

    from sketchrank.catalog import graph_queries

    folder = tables("sf0.01")
    edge_list = [(r.src, r.dst) for r in graph.parse_link_lines(read_table(spark, folder, "link_lines")).collect()]
    out = {}
    for s, d in edge_list:
        out.setdefault(s, []).append(d)
    saved = {}
    for r in read_table(spark, folder, "rank_snapshots").collect():
        if r.page.strip() in out:
            saved.setdefault(r.step, {})[r.page.strip()] = r.rank
    complete = [s for s, pages in saved.items() if len(pages) == len(out)]
    start = max(complete) if complete else max(saved)
    ranks = {p: saved[start].get(p, 1.0) for p in out}
    step, converged = start, False
    while step < 100:
        step += 1
        total = {p: 0.0 for p in ranks}
        for s, targets in out.items():
            for d in targets:
                if d in total:
                    total[d] += ranks[s] / len(targets)
        new = {p: math.floor((0.15 + 0.85 * total[p]) * 100000 + 0.500001) / 100000 for p in ranks}
        done = all(abs(new[p] - ranks[p]) < 0.5 for p in ranks)
        ranks = new
        if done:
            converged = True
            break
    got = graph_queries.pagerank_resume(spark, folder).collect()
    assert {(r.iterations, r.converged) for r in got} == {(step, converged)}
    g = {r.page: r.rank for r in got}
    assert set(g) == set(ranks) and max(abs(g[p] - ranks[p]) for p in ranks) <= 1e-5


def test_resume_takes_the_newest_step_even_if_it_ranks_no_current_page(spark):
    from sketchrank.plans import pagerank as pr

    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "src string, dst string")
    saved = spark.createDataFrame([("a", 2.0, 3), ("gone", 5.0, 4)], "page string, rank double, step int")
    start, step = pr.resume_start(pr.prepare_links(edges), saved)
    assert step == 4 and {r.page: r["rank"] for r in start.collect()} == {"a": 1.0, "b": 1.0, "c": 1.0}


def test_buckets_follow_the_links_not_the_session(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "a")], "src string, dst string")
    expected = {row.page: row.rank for row in pr.pagerank(edges).ranks.collect()}
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        layout = pr.prepare_links(edges)
        assert layout.partitions <= spark.sparkContext.defaultParallelism
        run = pr.iterate(layout, layout.pages.withColumn("rank", F.lit(1.0)))
        assert {row.page: row.rank for row in run.ranks.collect()} == expected
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
