"""Likeness, circles and triangles of small random graphs against plain searches."""

import math
import random
from itertools import combinations

import pytest

from sketchrank.operators import related
from sketchrank.operators.related import related_pages
from sketchrank.operators.triangles import link_triangles
from sketchrank.plans import pagerank
from sketchrank.plans.circles import circular_groups, rank_traps
from sketchrank.plans.hubs import hubs_and_authorities


def frame(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


def most_alike(edges, k):
    sources = {}
    for s, d in edges:
        sources.setdefault(d, set()).add(s)
    out = []
    for p, mine in sources.items():
        others = [(-len(mine & o) / len(mine | o), q, len(mine & o)) for q, o in sources.items() if q != p and mine & o]
        out += [(p, i, q, c, -s) for i, (s, q, c) in enumerate(sorted(others)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_related_pages_with_hubs_equal_a_comparison_of_all(spark, seed):
    rng = random.Random(seed)
    page = lambda: str(int(rng.paretovariate(0.6)) % 90)
    edges = [(page(), page()) for _ in range(250)]
    edges += [(hub, str(p)) for hub in ("h1", "h2", "h3") for p in rng.sample(range(160), 90)]  # far more links than allowed
    edges += edges[:20]
    for most_links in (12, 1000):
        assert sorted(map(tuple, related_pages(frame(spark, edges), 4, most_links).collect())) == most_alike(edges, 4)


def reachable(edges):
    follows = {}
    for s, d in edges:
        follows.setdefault(s, set()).add(d)
    reach = {}
    for start in {p for e in edges for p in e}:
        seen, todo = set(), [start]
        while todo:
            for q in follows.get(todo.pop(), set()) - seen:
                seen.add(q)
                todo.append(q)
        reach[start] = seen
    return reach


@pytest.mark.parametrize("n_edges", [45, 70])
def test_circles_equal_a_plain_search(spark, n_edges):
    rng = random.Random(n_edges)
    edges = [(str(rng.randrange(50)), str(rng.randrange(50))) for _ in range(n_edges)]
    edges += [("x1", "x2"), ("x2", "x3"), ("x3", "x1"), ("x3", "x3"), ("y", "y"), ("x1", "x2"), ("0", "x1")]
    reach = reachable(edges)
    expected = {p: min(q for q in r if p in reach[q]) for p, r in reach.items() if p in r}
    got = circular_groups(frame(spark, edges)).collect()
    assert {r.page: r.group_id for r in got} == expected and len(got) == len(expected)
    turned = {r.page: r for r in rank_traps(frame(spark, [(d, s) for s, d in edges])).collect()}
    for r in rank_traps(frame(spark, edges)).collect():
        assert (r.group_id, r.entries, r.exits) == (turned[r.page].group_id, turned[r.page].exits, turned[r.page].entries)
        assert r.trap == (r.exits == 0) and r.group_pages == list(expected.values()).count(r.group_id)


@pytest.mark.parametrize("heavy_factor", [4, 100])  # by the second, some sources and targets are heavy
def test_hubs_and_authorities_equal_a_plain_iteration(spark, monkeypatch, heavy_factor):
    monkeypatch.setattr(pagerank, "HEAVY_FACTOR", heavy_factor)
    rng = random.Random(3)
    edges = [(f"p{int(rng.paretovariate(0.7)) % 40}", f"p{int(rng.paretovariate(0.7)) % 50}") for _ in range(200)] + [("a", "p1"), ("p1", "b")]
    pages = sorted({p for e in edges for p in e})
    authority, hub = dict.fromkeys(pages, 1.0), dict.fromkeys(pages, 1.0)

    def scaled(values):
        length = math.sqrt(sum(v * v for v in values.values()))
        return {p: v / length for p, v in values.items()}

    for steps in range(1, 101):
        last = authority, hub
        authority = scaled({p: sum(hub[s] for s, d in edges if d == p) for p in pages})
        hub = scaled({p: sum(authority[d] for s, d in edges if s == p) for p in pages})
        if all(abs(new[p] - old[p]) < 1e-6 for new, old in zip((authority, hub), last) for p in pages):
            break
    got = {r.page: r for r in hubs_and_authorities(frame(spark, edges)).collect()}
    assert set(got) == set(pages) and {(r.iterations, r.converged) for r in got.values()} == {(steps, True)}
    assert all(abs(r.authority - authority[p]) < 1e-9 and abs(r.hub - hub[p]) < 1e-9 for p, r in got.items())
    assert got["a"].authority == 0 and got["b"].hub == 0
    assert {r.iterations for r in hubs_and_authorities(frame(spark, edges), max_steps=2).collect()} == {2}


def test_triangles_of_a_graph_with_hubs(spark):
    rng = random.Random(6)
    edges = [(str(rng.randrange(40)), str(rng.randrange(40))) for _ in range(150)] + [("hub", str(i)) for i in range(40)] + [("z", "z")]
    near = {p: {b for a, b in edges + [e[::-1] for e in edges] if a == p and a != b} for e in edges for p in e}
    expected = {p: (len(n), sum(b in near[a] for a, b in combinations(n, 2))) for p, n in near.items()}
    got = link_triangles(frame(spark, edges + edges[:9])).collect()
    assert {r.page: (r.neighbours, r.triangles) for r in got} == expected and len(got) == len(expected)
    assert all(r.clustering is None if r.neighbours < 2 else 0 <= r.clustering <= 1 for r in got)


def test_more_pairs_are_counted_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(related, "PAIRS", 10)
    edges = spark.createDataFrame([(s, f"p{i:02}") for s in "ab" for i in range(20) if s == "a" or i % 2], "src string, dst string")
    assert related._partitions(edges) == (190 + 45 + 9) // 10
    found = {(r.page, r.position): (r.related_page, r.common_sources) for r in related.related_pages(edges, k=2).collect()}
    assert len(found) == 40 and found["p01", 1] == ("p03", 2) and found["p00", 2] == ("p04", 1)
