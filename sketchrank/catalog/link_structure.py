"""Queries about the structure of the link graph (``link_lines``): likeness, circles and triangles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sketchrank.catalog.sql_rules import EDGES
from sketchrank.operators import related, triangles
from sketchrank.operators.graph import parse_link_lines
from sketchrank.plans import circles, hubs
from sketchrank.sources.tables import read_table


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_link_lines(read_table(spark, tables_dir, "link_lines"))


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page, the five pages most alike in who links to them."""
    return related.related_pages(_edges(spark, tables_dir))


RELATED_PAGES_SQL = f"""
WITH l AS (SELECT DISTINCT src, dst FROM ({EDGES})), n AS (SELECT dst, count(*) AS n FROM l GROUP BY dst),
c AS (SELECT a.dst AS page, b.dst AS related_page, count(*) AS common_sources
      FROM l a JOIN l b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL)
SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related_page) AS INTEGER) AS position,
       related_page, common_sources, similarity
FROM (SELECT c.*, common_sources / (p.n + r.n - common_sources) AS similarity
      FROM c JOIN n p ON c.page = p.dst JOIN n r ON c.related_page = r.dst)
QUALIFY position <= 5
"""


def link_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each page's neighbours are linked to each other."""
    return triangles.link_triangles(_edges(spark, tables_dir))


LINK_TRIANGLES_SQL = f"""
WITH e AS ({EDGES}), l AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
n AS (SELECT a, count(*) AS n FROM l GROUP BY a),
t AS (SELECT x.a, count(*) AS t FROM l x JOIN l y ON x.a = y.a AND x.b < y.b JOIN l z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT page, coalesce(n, 0) AS neighbours, coalesce(t, 0) AS triangles,
       CASE WHEN n > 1 THEN coalesce(t, 0) / (n * (n - 1) / 2) END AS clustering
FROM (SELECT src AS page FROM e UNION SELECT dst FROM e) p LEFT JOIN n ON n.a = page LEFT JOIN t ON t.a = page
"""


def hubs_and_authorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's score as an authority that good hubs link to, and as a hub that links to good authorities."""
    return hubs.hubs_and_authorities(_edges(spark, tables_dir))


def rank_traps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of pages that link in a circle, and whether rank can leave them."""
    return circles.rank_traps(_edges(spark, tables_dir))


RANK_TRAPS_SQL = f"""
WITH RECURSIVE e AS MATERIALIZED ({EDGES}), l AS MATERIALIZED (SELECT DISTINCT src, dst FROM e),
r AS (SELECT src, dst FROM l UNION SELECT r.src, l.dst FROM r JOIN l ON r.dst = l.src),
g AS MATERIALIZED (SELECT a.src AS page, min(a.dst) AS group_id FROM r a JOIN r b ON a.src = b.dst AND a.dst = b.src GROUP BY a.src),
x AS (SELECT s.group_id AS s, d.group_id AS d FROM e LEFT JOIN g s ON s.page = e.src LEFT JOIN g d ON d.page = e.dst
      WHERE s.group_id IS DISTINCT FROM d.group_id),
c AS (SELECT group_id, count(*) AS group_pages, (SELECT count(*) FROM x WHERE d = group_id) AS entries,
             (SELECT count(*) FROM x WHERE s = group_id) AS exits FROM g GROUP BY group_id)
SELECT page, group_id, group_pages, entries, exits, exits = 0 AS trap FROM g JOIN c USING (group_id)
"""
