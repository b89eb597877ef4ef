"""Connected components of an undirected graph held as DataFrames.

Two algorithms label every vertex with the smallest vertex id of its
component (ids of any orderable type: numbers, or names compared by code
point):

* ``star`` (default) alternates the large-star and small-star edge
  rewrites of Kiveris et al., "Connected Components in MapReduce and
  Beyond" (SoCC 2014).  It needs O(log^2 n) rounds, so long chains converge
  quickly.
* ``propagation`` spreads the smallest label along edges one hop per round;
  it needs as many rounds as the graph's diameter and serves as a check.

Every round is cut from its lineage with a reliable ``checkpoint`` under
``spark.checkpoint.dir``, so a lost executor costs one round, not the whole
history.  Convergence is tested exactly, and reaching ``max_rounds`` raises
rather than returning partial labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.operators.skew import join_spread
from plinth.session import ensure_checkpoint_dir


class ComponentsDidNotConverge(RuntimeError):
    """The iteration cap was reached before labels settled."""


def _undirected_pairs(edges: DataFrame) -> DataFrame:
    """(child, parent) with parent < child: one row per undirected edge, no self-loops."""
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return e.select(
        F.greatest("src", "dst").alias("child"), F.least("src", "dst").alias("parent")
    ).distinct()


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the minimum of u's closed neighbourhood."""
    both = pairs.select(F.col("child").alias("u"), F.col("parent").alias("v")).unionByName(
        pairs.select(F.col("parent").alias("u"), F.col("child").alias("v"))
    )
    # Only vertices with a larger neighbour have anything to pass on.
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.max("v").alias("top")).where("top > u").drop("top")
    # No distinct here: small-star takes minima, which repeats cannot change,
    # and de-duplicates its own output.
    return (
        join_spread(both.where(F.col("v") > F.col("u")), mins, ["u"], spread_by=F.col("v"), parts=8)
        .select(F.col("v").alias("child"), F.col("m").alias("parent"))
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect u and every smaller neighbour of u to the smallest of them."""
    mins = pairs.groupBy("child").agg(F.min("parent").alias("m"), F.max("parent").alias("top"))
    torn = mins.where("top <> m").select("child", "m")
    j = join_spread(pairs, torn, ["child"], spread_by=F.col("parent"), parts=8)
    moved = j.where(F.col("parent") != F.col("m")).select(
        F.col("parent").alias("child"), F.col("m").alias("parent")
    )
    own = mins.select("child", F.col("m").alias("parent"))
    return moved.unionByName(own).distinct()


def _is_forest_of_stars(pairs: DataFrame) -> bool:
    """True when every child has one parent and no parent is a child.

    Both conditions come from one aggregation over the two ends of every
    pair; only a single flag reaches the driver.
    """
    ends = pairs.select(
        F.explode(F.array(
            F.struct(F.col("child").alias("node"), F.lit(1).alias("as_child"), F.lit(0).alias("as_parent")),
            F.struct(F.col("parent").alias("node"), F.lit(0).alias("as_child"), F.lit(1).alias("as_parent")),
        )).alias("e")
    ).select("e.*")
    roles = ends.groupBy("node").agg(F.sum("as_child").alias("c"), F.max("as_parent").alias("p"))
    broken = roles.where((F.col("c") > 1) | ((F.col("c") >= 1) & (F.col("p") == 1)))
    return broken.limit(1).count() == 0


def _star_labels(pairs: DataFrame, max_rounds: int) -> DataFrame:
    """Star rounds until the pairs form a forest of stars; each round's output is checkpointed.

    The first round runs without a test: an edge list is rarely a forest of
    stars already, and when it is, a round leaves it unchanged.
    """
    current = None
    for _ in range(max_rounds):
        if current is not None and _is_forest_of_stars(current):
            return current
        nxt = _small_star(_large_star(pairs if current is None else current)).checkpoint(eager=True)
        if current is not None:
            current.unpersist()
        current = nxt
    if current is not None and _is_forest_of_stars(current):
        return current
    raise ComponentsDidNotConverge(f"labels still changing after {max_rounds} rounds")


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    *,
    algorithm: str = "star",
    max_rounds: int = 64,
) -> DataFrame:
    """Label each vertex with the smallest id in its component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` of the
    same type, read as undirected.  Edge endpoints missing from ``vertices``
    are added.  Self-loops, repeats and NULL endpoints change nothing; a
    vertex with no usable edge is its own component.  Returns ``(id,
    component)``, one row per distinct vertex.
    """
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = _undirected_pairs(edges)
    all_ids = (
        vertices.select("id")
        .unionByName(pairs.select(F.col("child").alias("id")))
        .unionByName(pairs.select(F.col("parent").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    if algorithm == "star":
        stars = _star_labels(pairs, max_rounds)
        return all_ids.join(stars.withColumnRenamed("child", "id"), "id", "left").select(
            "id", F.coalesce("parent", "id").alias("component")
        )
    if algorithm == "propagation":
        labels = _propagation(all_ids, pairs, max_rounds)
        return labels.select("id", F.col("label").alias("component"))
    raise ValueError(f"unknown algorithm {algorithm!r}")


def _propagation(vertices: DataFrame, pairs: DataFrame, max_rounds: int) -> DataFrame:
    both = (
        pairs.select(F.col("child").alias("a"), F.col("parent").alias("b"))
        .unionByName(pairs.select(F.col("parent").alias("a"), F.col("child").alias("b")))
        .checkpoint(eager=True)
    )
    labels = vertices.select("id", F.col("id").alias("label")).checkpoint(eager=True)
    for _ in range(max_rounds):
        offers = (
            both.join(labels.select(F.col("id").alias("b"), "label"), "b")
            .groupBy("a")
            .agg(F.min("label").alias("offer"))
            .withColumnRenamed("a", "id")
        )
        step = labels.join(offers, "id", "left").select(
            "id",
            F.least("label", F.coalesce("offer", "label")).alias("label"),
            (F.coalesce("offer", "label") < F.col("label")).alias("changed"),
        ).checkpoint(eager=True)
        changed = step.where("changed").limit(1).count()
        labels = step.select("id", "label")
        if changed == 0:
            return labels
    raise ComponentsDidNotConverge(f"labels still changing after {max_rounds} rounds")
