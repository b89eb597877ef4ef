"""Company-graph queries over ``party_links`` and ``parties``.

Each query takes ``(spark, folder)`` and returns a DataFrame.  Component
labels are the smallest member name of each component, so they are stable
whatever the algorithm or the batch order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators import graph as ops
from plinth.operators.components import connected_components
from plinth.session import read_table, scratch_path


def links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "party_links").select("source", "target", "type")


def parties(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "parties").select("name", "kind", "country", "founded")


# Component labels in DuckDB: a vertex takes the smallest name that reaches it.
LINK_LABELS_CTE = """
e AS (SELECT source AS a, target AS b FROM party_links WHERE source IS NOT NULL AND target IS NOT NULL
      UNION SELECT target, source FROM party_links WHERE source IS NOT NULL AND target IS NOT NULL),
v AS (SELECT source AS name FROM party_links WHERE source IS NOT NULL
      UNION SELECT target FROM party_links WHERE target IS NOT NULL),
r(name, label) AS (SELECT name, name FROM v
                   UNION SELECT e.b, r.label FROM r JOIN e ON e.a = r.name WHERE r.label < e.b),
lab AS (SELECT name, min(label) AS component FROM r GROUP BY name)"""


def vertices_from_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct company name at either end of a link."""
    return ops.endpoint_names(links(spark, folder))


VERTICES_FROM_EDGES_SQL = """
SELECT source AS name FROM party_links WHERE source IS NOT NULL
UNION SELECT target FROM party_links WHERE target IS NOT NULL
"""


def name_index(spark: SparkSession, folder: str) -> DataFrame:
    """``(name, id)`` for every register and link name; fails on an id collision."""
    lk = links(spark, folder)
    names = ops.endpoint_names(lk).unionByName(parties(spark, folder).select("name"))
    return ops.index_names(names)


def index_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Links rewritten to 64-bit name ids, after checking that no two names share one.

    The name-to-id table is written beside the links.
    """
    base = scratch_path(spark, "index_graph")
    run_index_graph(spark, folder, f"{base}/ids", f"{base}/links")
    return spark.read.parquet(f"{base}/links")


def build_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The graph's vertex table: the register plus link endpoints missing from it (kind 'missing')."""
    return ops.graph_vertices(parties(spark, folder), links(spark, folder))


BUILD_GRAPH_SQL = """
SELECT name, kind, country, founded, true AS in_register FROM parties
UNION ALL
SELECT name, 'missing', NULL, NULL, false FROM (
  SELECT source AS name FROM party_links WHERE source IS NOT NULL
  UNION SELECT target FROM party_links WHERE target IS NOT NULL)
WHERE name NOT IN (SELECT name FROM parties)
"""


def party_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex of the full company graph, register included, with its component's smallest name."""
    lk = links(spark, folder)
    return ops.components(ops.graph_vertices(parties(spark, folder), lk), lk)


PARTY_COMPONENTS_SQL = f"""
WITH RECURSIVE {LINK_LABELS_CTE}
SELECT p.name, coalesce(lab.component, p.name) AS component
FROM (SELECT name FROM parties UNION SELECT name FROM v) p LEFT JOIN lab USING (name)
"""


def label_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Register rows with their component label attached."""
    lk = links(spark, folder)
    pt = parties(spark, folder)
    labels = ops.components(ops.graph_vertices(pt, lk), lk)
    return pt.join(labels, "name").select("name", "kind", "country", "founded", "component")


LABEL_VERTICES_SQL = f"""
WITH RECURSIVE {LINK_LABELS_CTE}
SELECT p.name, p.kind, p.country, p.founded, coalesce(lab.component, p.name) AS component
FROM parties p LEFT JOIN lab USING (name)
"""


def party_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: link graph, its components, and each component's members as one line."""
    return ops.component_members(ops.link_components(links(spark, folder)))


PARTY_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE {LINK_LABELS_CTE}
SELECT component, string_agg(name, ', ' ORDER BY name) AS members, count(*) AS size
FROM lab GROUP BY component
"""


def components_by_link_type(spark: SparkSession, folder: str, link_type: str = "suit") -> DataFrame:
    """Components formed by links of one type only (default 'suit'), over those links' endpoints."""
    lk = links(spark, folder).where(F.col("type") == link_type)
    usable = ops.usable_links(lk)
    return ops.components(ops.endpoint_names(usable), usable)


COMPONENTS_BY_LINK_TYPE_SQL = """
WITH RECURSIVE
s AS (SELECT source, target FROM party_links
      WHERE type = 'suit' AND source IS NOT NULL AND target IS NOT NULL),
e AS (SELECT source AS a, target AS b FROM s UNION SELECT target, source FROM s),
v AS (SELECT source AS name FROM s UNION SELECT target FROM s),
r(name, label) AS (SELECT name, name FROM v
                   UNION SELECT e.b, r.label FROM r JOIN e ON e.a = r.name WHERE r.label < e.b)
SELECT name, min(label) AS component FROM r GROUP BY name
"""


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Members and link rows per component of the link graph, link rows split by type."""
    lk = links(spark, folder)
    return ops.component_sizes(ops.link_components(lk), lk)


COMPONENT_SIZES_SQL = f"""
WITH RECURSIVE {LINK_LABELS_CTE},
m AS (SELECT component, count(*) AS vertices FROM lab GROUP BY component),
l AS (SELECT lab.component, count(*) AS links,
             count(*) FILTER (WHERE type = 'suit') AS suits,
             count(*) FILTER (WHERE type = 'resolved') AS resolved,
             count(*) FILTER (WHERE type = 'licensing') AS licensing
      FROM party_links k JOIN lab ON k.source = lab.name
      WHERE k.source IS NOT NULL AND k.target IS NOT NULL GROUP BY lab.component)
SELECT m.component, m.vertices, coalesce(links, 0) AS links, coalesce(suits, 0) AS suits,
       coalesce(resolved, 0) AS resolved, coalesce(licensing, 0) AS licensing
FROM m LEFT JOIN l USING (component)
"""


def largest_components(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest components of the link graph, ranked by size then name."""
    sizes = ops.link_components(links(spark, folder)).groupBy("component").agg(
        F.count(F.lit(1)).alias("vertices")
    )
    return ops.top_ranked(
        sizes, 10, [F.col("vertices").desc(), F.col("component").asc()], ["component", "vertices"]
    )


LARGEST_COMPONENTS_SQL = f"""
WITH RECURSIVE {LINK_LABELS_CTE},
m AS (SELECT component, count(*) AS vertices FROM lab GROUP BY component)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY vertices DESC, component) AS INTEGER) AS rank,
         component, vertices FROM m)
WHERE rank <= 10
"""


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: vertices, usable links, components, largest, missing and isolated names.

    Each figure is a scalar subquery over its own aggregate, so no join of
    one-row tables is needed.
    """
    lk = links(spark, folder)
    pt = parties(spark, folder)
    names = ops.endpoint_names(lk)
    sizes = ops.link_components(lk).groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    figures = {
        "vertices": names.agg(F.count(F.lit(1))),
        "links": ops.usable_links(lk).agg(F.count(F.lit(1))),
        "components": sizes.agg(F.count(F.lit(1))),
        "largest": sizes.agg(F.coalesce(F.max("n"), F.lit(0)).cast("long")),
        "missing": names.join(pt.select("name"), "name", "left_anti").agg(F.count(F.lit(1))),
        "isolated": pt.select("name").distinct().join(names, "name", "left_anti").agg(F.count(F.lit(1))),
    }
    return spark.range(1).select(*[df.scalar().alias(k) for k, df in figures.items()])


GRAPH_SUMMARY_SQL = f"""
WITH RECURSIVE {LINK_LABELS_CTE},
m AS (SELECT component, count(*) AS n FROM lab GROUP BY component)
SELECT (SELECT count(*) FROM v) AS vertices,
       (SELECT count(*) FROM party_links WHERE source IS NOT NULL AND target IS NOT NULL) AS links,
       (SELECT count(*) FROM m) AS components,
       (SELECT coalesce(max(n), 0) FROM m) AS largest,
       (SELECT count(*) FROM v WHERE name NOT IN (SELECT name FROM parties)) AS missing,
       (SELECT count(DISTINCT name) FROM parties WHERE name NOT IN (SELECT name FROM v)) AS isolated
"""


def party_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Per company: links it starts, links it receives and distinct counterparts."""
    return ops.degrees(links(spark, folder))


PARTY_DEGREES_SQL = """
WITH u AS (SELECT * FROM party_links WHERE source IS NOT NULL AND target IS NOT NULL),
n AS (SELECT source AS name FROM u UNION SELECT target FROM u),
c AS (SELECT name, count(*) AS counterparts FROM (
        SELECT source AS name, target AS other FROM u WHERE source <> target
        UNION SELECT target, source FROM u WHERE source <> target) GROUP BY name)
SELECT n.name,
       (SELECT count(*) FROM u WHERE u.source = n.name) AS out_links,
       (SELECT count(*) FROM u WHERE u.target = n.name) AS in_links,
       coalesce(c.counterparts, 0) AS counterparts
FROM n LEFT JOIN c USING (name)
"""


def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    """Company pairs with actions in both directions, and the link rows each way."""
    return ops.reciprocal(links(spark, folder))


RECIPROCAL_LINKS_SQL = """
WITH d AS (SELECT source, target, count(*) AS n FROM party_links
           WHERE source IS NOT NULL AND target IS NOT NULL AND source <> target GROUP BY 1, 2)
SELECT f.source AS party_a, f.target AS party_b, f.n AS a_to_b, b.n AS b_to_a
FROM d f JOIN d b ON f.source = b.target AND f.target = b.source WHERE f.source < f.target
"""


def missing_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Quality check: link endpoints with no register entry, and how many link rows name them."""
    return ops.missing_parties(parties(spark, folder), links(spark, folder))


MISSING_PARTIES_SQL = """
WITH m AS (SELECT source AS name FROM party_links WHERE source IS NOT NULL
           UNION ALL SELECT target FROM party_links
           WHERE target IS NOT NULL AND (source IS NULL OR target <> source))
SELECT name, count(*) AS links FROM m WHERE name NOT IN (SELECT name FROM parties) GROUP BY name
"""


def hub_parties(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty companies with most distinct counterparts, ranked."""
    cp = ops.counterparts(links(spark, folder))
    return ops.top_ranked(cp, 20, [F.col("counterparts").desc(), F.col("name").asc()], ["name", "counterparts"])


HUB_PARTIES_SQL = """
WITH u AS (SELECT * FROM party_links WHERE source IS NOT NULL AND target IS NOT NULL AND source <> target),
c AS (SELECT name, count(*) AS counterparts FROM (
        SELECT source AS name, target AS other FROM u UNION SELECT target, source FROM u) GROUP BY name)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY counterparts DESC, name) AS INTEGER) AS rank, name, counterparts
  FROM c) WHERE rank <= 20
"""


def party_components_by_country(spark: SparkSession, folder: str, country: str | None = None) -> DataFrame:
    """Litigation clusters within each country, with every member's link rows to parties abroad."""
    return ops.components_by_country(parties(spark, folder), links(spark, folder), country)


PARTY_COMPONENTS_BY_COUNTRY_SQL = """
WITH RECURSIVE
p AS (SELECT name, country FROM parties WHERE country IS NOT NULL),
k AS (SELECT source, target, s.country AS sc, t.country AS tc
      FROM party_links JOIN p s ON source = s.name JOIN p t ON target = t.name),
e AS (SELECT source AS a, target AS b FROM k WHERE sc = tc UNION SELECT target, source FROM k WHERE sc = tc),
r(name, label) AS (SELECT name, name FROM p
                   UNION SELECT e.b, r.label FROM r JOIN e ON e.a = r.name WHERE r.label < e.b),
f AS (SELECT name, count(*) AS n FROM (SELECT source AS name FROM k WHERE sc <> tc
      UNION ALL SELECT target FROM k WHERE sc <> tc) GROUP BY name)
SELECT country, name, min(label) AS component, coalesce(any_value(n), 0) AS foreign_links
FROM p JOIN r USING (name) LEFT JOIN f USING (name) GROUP BY country, name
"""


def party_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles each company belongs to: tight groups in which everyone has a case with everyone."""
    return ops.triangles(links(spark, folder))


PARTY_TRIANGLES_SQL = """
WITH v AS (SELECT source AS name FROM party_links WHERE source IS NOT NULL
           UNION SELECT target FROM party_links WHERE target IS NOT NULL),
e AS (SELECT DISTINCT least(source, target) AS a, greatest(source, target) AS b FROM party_links WHERE source <> target),
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM e x JOIN e y ON x.b = y.a JOIN e z ON z.a = x.a AND z.b = y.b),
c AS (SELECT name, count(*) AS n FROM (SELECT unnest([p, q, r]) AS name FROM t) GROUP BY name)
SELECT name, coalesce(n, 0) AS triangles FROM v LEFT JOIN c USING (name)
"""


def party_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every company over the directed litigation links: the most targeted players."""
    return ops.pagerank(links(spark, folder))


def party_communities(spark: SparkSession, folder: str, rounds: int = 10) -> DataFrame:
    """Groups of companies that mostly have cases with each other, which hubs would join into one component."""
    return ops.communities(links(spark, folder), rounds)


PARTY_COMMUNITIES_SQL = """
WITH RECURSIVE
v AS (SELECT source AS name FROM party_links WHERE source IS NOT NULL
      UNION SELECT target FROM party_links WHERE target IS NOT NULL),
e AS (SELECT source AS name, target AS voter FROM party_links WHERE source IS NOT NULL AND target IS NOT NULL
      UNION SELECT target, source FROM party_links WHERE source IS NOT NULL AND target IS NOT NULL
      UNION SELECT name, name FROM v),
s(round, name, community) AS (
  SELECT 0, name, name FROM v
  UNION ALL
  SELECT round + 1, name, community FROM (
    SELECT round, e.name, community, row_number() OVER (PARTITION BY e.name ORDER BY count(*) DESC, community) AS k
    FROM s JOIN e ON e.voter = s.name WHERE round < 10 GROUP BY round, e.name, community)
  WHERE k = 1)
SELECT name, community, count(*) OVER (PARTITION BY community) AS size FROM s WHERE round = 10
"""


def repair_party_links(spark: SparkSession, folder: str) -> DataFrame:
    """All litigation links with company names spelt as in the register, so that variants are one company.

    The repaired links and a report of the replaced names are written as tables.
    """
    base = scratch_path(spark, "repair_party_links")
    run_repair_links(spark, folder, f"{base}/links", f"{base}/replaced")
    return spark.read.parquet(f"{base}/links")


REPAIR_PARTY_LINKS_SQL = r"""
WITH p AS (SELECT DISTINCT name, lower(regexp_replace(trim(name, E' \t\r\n'), '[ \t\r\n]+', ' ', 'g')) AS plain FROM parties),
one AS (SELECT plain, min(name) AS found FROM p GROUP BY plain HAVING count(*) = 1),
v AS (SELECT source AS name FROM party_links UNION SELECT target FROM party_links),
r AS (SELECT name, found FROM v JOIN one ON plain = lower(regexp_replace(trim(name, E' \t\r\n'), '[ \t\r\n]+', ' ', 'g'))
      WHERE name NOT IN (SELECT name FROM p))
SELECT coalesce(s.found, source) AS source, coalesce(t.found, target) AS target, lower(trim(type, E' \t\r\n')) AS type
FROM party_links LEFT JOIN r s ON source = s.name LEFT JOIN r t ON target = t.name
"""


def run_repair_links(spark: SparkSession, folder: str, links_path: str, replaced_path: str) -> None:
    """Write each replaced name with the register name that took its place, then the repaired links."""
    found = links(spark, folder)
    ops.name_repairs(parties(spark, folder), found).write.mode("overwrite").parquet(replaced_path)
    ops.repaired_links(found, spark.read.parquet(replaced_path)).write.mode("overwrite").parquet(links_path)


def party_name_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The name-to-id table behind ``index_graph``: every register and link name with its 64-bit id."""
    return name_index(spark, folder)


def party_components_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """``party_components`` computed by min-label propagation instead of star rounds.

    Propagation needs as many rounds as the graph's diameter, so it is the
    slower method on long chains; it serves as an independent check of the
    default algorithm, and both must give the same labels.
    """
    lk = links(spark, folder)
    vertices = ops.graph_vertices(parties(spark, folder), lk)
    edges = ops.usable_links(lk).select(F.col("source").alias("src"), F.col("target").alias("dst"))
    labels = connected_components(vertices.select(F.col("name").alias("id")), edges, algorithm="propagation", max_rounds=512)
    return labels.select(F.col("id").alias("name"), "component")


PARTY_COMPONENTS_PROPAGATION_SQL = PARTY_COMPONENTS_SQL


def run_index_graph(spark: SparkSession, folder: str, ids_path: str, links_path: str) -> None:
    """Write the name-to-id table and the links rewritten to ids; fails before writing on a collision."""
    name_index(spark, folder).write.mode("overwrite").parquet(ids_path)
    ops.indexed_links(links(spark, folder)).write.mode("overwrite").parquet(links_path)
