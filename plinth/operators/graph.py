"""The company graph: parties as vertices, litigation links as edges.

Links are ``(source, target, type)`` rows between company names; the
register is ``(name, kind, country, founded)``.  Names are compared exactly,
code point by code point, so a name differing only by case or a trailing
space is another vertex.  Components use :mod:`plinth.operators.components`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.functions.hashing import name_id
from plinth.operators.components import connected_components
from plinth.operators.skew import join_spread
from plinth.session import ensure_checkpoint_dir


class NameIdCollision(ValueError):
    """Two distinct names received the same 64-bit id."""


def usable_links(links: DataFrame) -> DataFrame:
    """Links with both ends present."""
    return links.where(F.col("source").isNotNull() & F.col("target").isNotNull())


def endpoint_names(links: DataFrame) -> DataFrame:
    """Distinct non-NULL names at either end of a link, read in one scan."""
    return (
        links.select(F.explode(F.array("source", "target")).alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )


def index_names(names: DataFrame) -> DataFrame:
    """``(name, id)`` for distinct names; raises :class:`NameIdCollision` on a shared id.

    The check is one aggregation; only the count of colliding ids reaches
    the driver.
    """
    ids = names.select("name").where(F.col("name").isNotNull()).distinct().withColumn("id", name_id("name"))
    clashes = ids.groupBy("id").count().where(F.col("count") > 1)
    found = clashes.limit(1).collect()
    if found:
        raise NameIdCollision(f"id {found[0]['id']} is shared by {found[0]['count']} names")
    return ids


def indexed_links(links: DataFrame) -> DataFrame:
    """Links rewritten to name ids; ids depend on the name alone, so no join is needed."""
    return usable_links(links).select(
        name_id("source").alias("src_id"), name_id("target").alias("dst_id"), "type"
    )


def graph_vertices(parties: DataFrame, links: DataFrame) -> DataFrame:
    """Register rows plus link endpoints missing from it (kind 'missing')."""
    reg = parties.select("name", "kind", "country", "founded", F.lit(True).alias("in_register"))
    missing = endpoint_names(links).join(parties.select("name"), "name", "left_anti")
    added = missing.select(
        "name",
        F.lit("missing").alias("kind"),
        F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("int").alias("founded"),
        F.lit(False).alias("in_register"),
    )
    return reg.unionByName(added)


def components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``(name, component)``: the smallest name connected to each vertex."""
    edges = usable_links(links).select(F.col("source").alias("src"), F.col("target").alias("dst"))
    labels = connected_components(vertices.select(F.col("name").alias("id")), edges)
    return labels.select(F.col("id").alias("name"), "component")


def link_components(links: DataFrame) -> DataFrame:
    """Components of the graph whose vertices are the link endpoints."""
    return components(endpoint_names(links), links)


def component_members(labels: DataFrame) -> DataFrame:
    """One row per component: members sorted and joined by ', ', and their count."""
    return labels.groupBy("component").agg(
        F.array_join(F.array_sort(F.collect_list("name")), ", ").alias("members"),
        F.count(F.lit(1)).alias("size"),
    )


def component_sizes(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Members and link rows per component, link rows split by type."""
    # Links are counted per source first, so a hub's links are one row in the join.
    per_source = usable_links(links).groupBy("source").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(F.col("type") == "suit").alias("suits"),
        F.count_if(F.col("type") == "resolved").alias("resolved"),
        F.count_if(F.col("type") == "licensing").alias("licensing"),
    )
    counts = (
        per_source.join(labels.select(F.col("name").alias("source"), "component"), "source")
        .groupBy("component")
        .agg(*[F.sum(c).alias(c) for c in ["links", "suits", "resolved", "licensing"]])
    )
    members = labels.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))
    return members.join(counts, "component", "left").select(
        "component",
        "vertices",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["links", "suits", "resolved", "licensing"]],
    )


def top_ranked(df: DataFrame, k: int, order: list, columns: list[str]) -> DataFrame:
    """The first k rows by ``order`` with a gapless rank; only k rows per partition move."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def degrees(links: DataFrame) -> DataFrame:
    """Per name: links it starts, links it receives, distinct other names it touches.

    Both ends of every link are counted in one aggregation (a self-link
    once at each end), then joined with the counterpart counts.
    """
    u = usable_links(links)
    ends = u.select(
        F.explode(F.array(
            F.struct(F.col("source").alias("name"), F.lit(1).alias("o"), F.lit(0).alias("i")),
            F.struct(F.col("target").alias("name"), F.lit(0).alias("o"), F.lit(1).alias("i")),
        )).alias("e")
    ).select("e.*")
    counts = ends.groupBy("name").agg(
        F.sum("o").cast("long").alias("out_links"), F.sum("i").cast("long").alias("in_links")
    )
    return counts.join(counterparts(links), "name", "left").select(
        "name", "out_links", "in_links", F.coalesce("counterparts", F.lit(0)).cast("long").alias("counterparts")
    )


def counterparts(links: DataFrame) -> DataFrame:
    """Distinct other names each name is linked with, in either direction."""
    u = usable_links(links).where(F.col("source") != F.col("target"))
    pairs = u.select(F.col("source").alias("name"), F.col("target").alias("other")).unionByName(
        u.select(F.col("target").alias("name"), F.col("source").alias("other"))
    )
    return pairs.distinct().groupBy("name").agg(F.count(F.lit(1)).alias("counterparts"))


def reciprocal(links: DataFrame) -> DataFrame:
    """Unordered pairs with links in both directions and the row count each way."""
    directed = (
        usable_links(links)
        .where(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    fwd = directed.where(F.col("source") < F.col("target")).select(
        F.col("source").alias("party_a"), F.col("target").alias("party_b"), F.col("n").alias("a_to_b")
    )
    back = directed.where(F.col("source") > F.col("target")).select(
        F.col("target").alias("party_a"), F.col("source").alias("party_b"), F.col("n").alias("b_to_a")
    )
    return fwd.join(back, ["party_a", "party_b"])


def missing_parties(parties: DataFrame, links: DataFrame) -> DataFrame:
    """Endpoint names absent from the register, with the link rows naming them."""
    mentions = (
        links.select(F.array_distinct(F.array("source", "target")).alias("ends"))
        .select(F.explode("ends").alias("name"))
        .where(F.col("name").isNotNull())
    )
    return (
        mentions.join(parties.select("name"), "name", "left_anti")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def components_by_country(parties: DataFrame, links: DataFrame, country: str | None = None) -> DataFrame:
    """Components within each country, and every party's number of link rows with parties abroad.

    Parties without a country, and names outside the register, connect nobody.
    With ``country`` only that country's parties are returned.
    """
    ensure_checkpoint_dir(links.sparkSession)
    placed = parties.where(F.col("country").isNotNull()).select("name", "country")
    tied = usable_links(links).groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    for end, other in (("source", "target"), ("target", "source")):
        side = placed.select(F.col("name").alias(end), F.col("country").alias(f"{end}_country"))
        tied = join_spread(tied, side, [end], spread_by=F.col(other), parts=4)
    if country is not None:
        placed = placed.where(F.col("country") == country)
        tied = tied.where((F.col("source_country") == country) | (F.col("target_country") == country))
    tied = tied.checkpoint()
    labels = components(placed, tied.where("source_country = target_country"))
    foreign = (
        tied.where("source_country <> target_country")
        .select(F.explode(F.array("source", "target")).alias("name"), "n")
        .groupBy("name")
        .agg(F.sum("n").alias("foreign_links"))
    )
    return placed.join(labels, "name").join(foreign, "name", "left").select(
        "country", "name", "component", F.coalesce("foreign_links", F.lit(0)).cast("long").alias("foreign_links")
    )


def triangles(links: DataFrame) -> DataFrame:
    """How many triangles of mutually linked names each name belongs to.

    Every pair points from the name with fewer counterparts to the other, so
    even the largest hub starts few pairs: at most the square root of twice
    their number.  Two pairs from one name are closed by a third.
    """
    ensure_checkpoint_dir(links.sparkSession)
    linked = usable_links(links).where(F.col("source") != F.col("target"))
    pairs = linked.select(F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")).distinct()
    degree = pairs.select(F.explode(F.array("a", "b")).alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    for end, other in (("a", "b"), ("b", "a")):
        side = degree.select(F.col("name").alias(end), F.struct("n", "name").alias(f"{end}_at"))
        pairs = join_spread(pairs, side, [end], spread_by=F.col(other), parts=4)
    pairs = pairs.select(
        F.least("a_at", "b_at")["name"].alias("low"), F.greatest("a_at", "b_at")["name"].alias("high")
    ).checkpoint()
    corners = pairs.withColumnRenamed("high", "a").join(pairs.withColumnRenamed("high", "b"), "low").where("a < b")
    sides = pairs.select(F.least("low", "high").alias("a"), F.greatest("low", "high").alias("b"))
    found = corners.join(sides, ["a", "b"]).select(F.explode(F.array("low", "a", "b")).alias("name"))
    counts = found.groupBy("name").agg(F.count(F.lit(1)).alias("triangles"))
    return endpoint_names(links).join(counts, "name", "left").select(
        "name", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")
    )


class ScoresDidNotSettle(RuntimeError):
    """The round cap was reached before the scores settled."""


def pagerank(links: DataFrame, *, damping: float = 0.85, tolerance: float = 5e-5, max_rounds: int = 200) -> DataFrame:
    """PageRank of every linked name over distinct directed links, self-links left out.

    A name's score adds up what flows to it over paths of 0, 1, 2... links.
    Names that start no link would hand their score to all alike, which only
    scales the result, so it is left to the final division by the sum.  Rounds
    stop when the last flow is below ``tolerance`` of every score; reaching
    ``max_rounds`` raises instead of returning unsettled scores.

    Rounds work on name ids, so that names, however long, are shuffled and
    stored once and not in every round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    names = index_names(endpoint_names(links)).checkpoint()
    edges = (
        usable_links(links)
        .where(F.col("source") != F.col("target"))
        .select(name_id("source").alias("id"), name_id("target").alias("target"))
        .distinct()
    )
    fan = edges.groupBy("id").agg((damping / F.count(F.lit(1))).alias("share"))
    edges = edges.join(fan.hint("merge"), "id").checkpoint()
    state = names.select("id", F.lit(1.0).alias("score"), F.lit(1.0).alias("flow"))
    for done in range(1, max_rounds + 1):
        came = (
            edges.join(state.where("flow > 0").select("id", "flow").hint("merge"), "id")
            .groupBy(F.col("target").alias("id"))
            .agg(F.sum(F.col("flow") * F.col("share")).alias("came"))
        )
        flow = F.coalesce("came", F.lit(0.0))
        state = state.join(came.hint("merge"), "id", "left").select("id", (F.col("score") + flow).alias("score"), flow.alias("flow")).checkpoint()
        if done % 4 and done < max_rounds:
            continue
        sums = state.agg(F.max(F.col("flow") / F.col("score")).alias("left"), F.sum("score").alias("total")).first()
        if sums["left"] is None or sums["left"] <= tolerance:
            return names.join(state.hint("merge"), "id").select("name", (F.col("score") / F.lit(sums["total"])).alias("score"))
    raise ScoresDidNotSettle(f"scores still changing after {max_rounds} rounds")


def communities(links: DataFrame, rounds: int = 10) -> DataFrame:
    """Communities of names by label propagation: ``(name, community, size)``.

    Every name starts as its own community.  In each round all names take, at
    once, the community most frequent among their distinct counterparts and
    themselves; the smallest community name wins a tie.  The state after
    ``rounds`` rounds is returned, settled or not.  A hub's votes are counted
    per community before they meet in one task.
    """
    ensure_checkpoint_dir(links.sparkSession)
    names = endpoint_names(links).checkpoint()
    ends = usable_links(links).select(F.explode(F.array(
        F.struct(F.col("source").alias("name"), F.col("target").alias("voter")),
        F.struct(F.col("target").alias("name"), F.col("source").alias("voter")),
    )).alias("e")).select("e.*")
    votes = ends.unionByName(names.select("name", F.col("name").alias("voter"))).distinct().checkpoint()
    state = names.withColumn("community", F.col("name"))
    for _ in range(rounds):
        cast = join_spread(votes, state.withColumnRenamed("name", "voter"), ["voter"], spread_by=F.col("name"), parts=4)
        counted = cast.groupBy("name", "community").agg(F.count(F.lit(1)).alias("n"))
        state = counted.groupBy("name").agg(F.min(F.struct(-F.col("n"), "community"))["community"].alias("community")).checkpoint()
    sizes = state.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return join_spread(state, sizes, ["community"], spread_by=F.col("name")).select("name", "community", "size")


_SPACE = " \t\r\n"


def name_repairs(parties: DataFrame, links: DataFrame) -> DataFrame:
    """``(name, register_name)`` for every linked name that is a variant of one registered name.

    Names are alike when only white space and the case of letters tell them
    apart.  A registered name is never replaced, nor is one that is like several.
    """
    plain = F.lower(F.regexp_replace(F.btrim("name", F.lit(_SPACE)), f"[{_SPACE}]+", " "))
    registered = parties.select("name").where(F.col("name").isNotNull()).distinct()
    single = (
        registered.groupBy(plain.alias("plain"))
        .agg(F.min("name").alias("register_name"), F.count(F.lit(1)).alias("n"))
        .where("n = 1")
        .drop("n")
    )
    unknown = endpoint_names(links).join(registered, "name", "left_anti").withColumn("plain", plain)
    return unknown.join(single, "plain").select("name", "register_name")


def repaired_links(links: DataFrame, repairs: DataFrame) -> DataFrame:
    """All links with both names repaired by ``repairs``, and types in lower case without outer white space."""
    for end, other in (("source", "target"), ("target", "source")):
        named = repairs.select(F.col("name").alias(end), F.col("register_name").alias("_found"))
        links = join_spread(links, named, [end], spread_by=F.col(other), how="left", parts=4)
        links = links.withColumn(end, F.coalesce("_found", end)).drop("_found")
    return links.select("source", "target", F.lower(F.btrim("type", F.lit(_SPACE))).alias("type"))
