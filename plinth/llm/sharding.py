"""Placement of rows in shards by a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.tables import rank_in_groups, stored


@dataclass(frozen=True)
class Node:
    """A region, a rack or a shard.  Only shards have a ``shard`` number and a weight of their own."""

    name: str
    children: tuple[Node, ...] = field(default=())
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def cluster(shards: int, *, founded: int = 40, per_rack: int = 5, racks: int = 2) -> Node:
    """The tree of a cluster that was founded with ``founded`` shards and grew to ``shards``.

    The founding shards fill regions of ``racks`` racks with ``per_rack``
    shards.  Every later shard opens a region of its own, which leaves the
    weights of all earlier subtrees as they were, so rows move only into it.
    """
    if shards < 1:
        raise ValueError("a cluster has at least one shard")
    leaves = [Node(f"shard-{s}", shard=s) for s in range(shards)]
    first = leaves[: min(shards, founded)]
    stands = [Node(f"rack-{i // per_rack}", tuple(first[i : i + per_rack])) for i in range(0, len(first), per_rack)]
    regions = [Node(f"region-{i // racks}", tuple(stands[i : i + racks])) for i in range(0, len(stands), racks)]
    regions += [Node(f"region-of-{n.name}", (Node(f"rack-of-{n.name}", (n,)),)) for n in leaves[founded:]]
    return Node("cluster", tuple(regions))


def _draw(key: Column, child: Column) -> Column:
    """Time of a key's first arrival at a node, whose rate is the node's weight.

    The earliest of several such times belongs to a node with a chance in
    proportion to its weight, and the order of two nodes does not depend on a third.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / child["weight"]


def shard_of(key: Column, tree: Node) -> Column:
    """Shard number of a key: from the root, descend to the child with the earliest draw.

    When a subtree's weight changes, its siblings keep their draws, so keys
    move only into it (weight gained) or out of it (weight lost).  NULL keys
    share one place.
    """
    nodes, depths = [tree], [0]
    below: list[list[int]] = []
    for at, node in enumerate(nodes):
        below.append([])
        for child in node.children:
            if child.weight > 0:
                below[at].append(len(nodes))
                nodes.append(child)
                depths.append(depths[at] + 1)
    child_type = "array<struct<name: string, weight: double, node: int>>"
    children = F.array(*[
        F.array(*[F.struct(F.lit(nodes[i].name), F.lit(float(nodes[i].weight)), F.lit(i)) for i in own]).cast(child_type)
        for own in below
    ])
    shards = F.array(*[F.lit(node.shard).cast("int") for node in nodes])

    def descend(node: Column, _: Column) -> Column:
        draws = F.transform(children[node], lambda c: F.struct(_draw(key, c).alias("draw"), c["node"].alias("node")))
        return F.coalesce(F.array_min(draws)["node"], node)  # a shard has no children

    return shards[F.aggregate(F.sequence(F.lit(1), F.lit(max(depths[-1], 1))), F.lit(0), descend)]


def assign_shards(rows: DataFrame, key_col: str, tree: Node, *, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard counted from 0 without gaps.

    Rows with one key share a shard, and ``ties`` order them there; rows equal
    in all of these may swap slots.  ``rows`` should be narrow: it is written
    once.  Columns named ``shard`` or ``slot`` are replaced.
    """
    placed = rows.drop("shard", "slot").withColumns({
        "shard": shard_of(F.col(key_col), tree).cast("int"),
        "_order": F.xxhash64(F.col(key_col), F.lit("slot")),
    })
    return rank_in_groups(stored(placed, "shards"), ["shard"], "_order", [key_col, *ties], "slot").drop("_order")
