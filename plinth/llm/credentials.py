"""Secrets in texts, told from copied examples by how many owners and repositories hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.tables import stored
from plinth.operators.skew import join_spread

# Pattern, group that holds the value, least length of that value; in order of listing.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
    # Long keys of mixed letters and digits.
    "opaque": (r"(?<![A-Za-z0-9_-])(?=[A-Z0-9_-]*[a-z])(?=[a-z0-9_-]*[A-Z])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{32,}+", 0, 32),
}
BASE_KINDS = ("assign", "access", "hex")
# Runs of 24 and more have the same matches as all runs of which shorter ones are dropped.
_SCANNED = {"access": r"AKIA[A-Z0-9]{16,}+", "hex": r"[0-9a-f]{24,}+"}


def _scan(text: Column, kind: str) -> Column:
    """The matches of a kind, each with the number of characters between it and the one before."""
    pattern = _SCANNED.get(kind, KINDS[kind][0])
    return F.when(
        text.rlike(pattern),
        F.arrays_zip(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
            F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        ),
    )


def find_secrets(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Every secret of every text, with how widely its value is held in the corpus.

    Returns one row per row of ``docs``: the id column, ``found`` (the secrets
    by start: kind, start, end in code points, repositories and owners that
    hold the value, and whether it looks ``live``), and the counts ``n_live``
    and ``n_copied``.  A value held by at least ``example_owners`` owners or
    ``example_repositories`` repositories is a copied example; one held by
    fewer of both is live-looking.  A repository is known by its name within
    its owner.

    Spans of every kind are listed, examples included.  NULL and empty texts, and texts without a match, have an empty list; NULL owners and
    repositories count as one owner or repository; repeated rows are separate
    rows of one repository.
    """
    scanned = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.col(repository_col).cast("string").alias("repository"),
            F.col(owner_col).cast("string").alias("owner"),
            F.array(*[
                F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), _scan(F.col(text_col), kind).alias("parts"))
                for rank, kind in enumerate(KINDS)
            ]).alias("kinds"),
        ).withColumn("kinds", F.filter("kinds", lambda k: k["parts"].isNotNull())),
        "secret-scan",
    )
    parts = (
        scanned.where(F.size("kinds") > 0)
        .select("row", "repository", "owner", F.explode("kinds").alias("k"))
        .select("row", "repository", "owner", "k.rank", "k.kind", F.posexplode("k.parts").alias("at", "p"))
    )
    so_far = Window.partitionBy("row", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    length = F.coalesce(F.length("p.match"), F.lit(0))
    placed = parts.withColumn("end", F.sum(F.col("p.gap") + length).over(so_far)).where("p.match IS NOT NULL")
    value = F.when(
        F.col("kind") == "assign", F.regexp_extract("p.match", KINDS["assign"][0], 2)
    ).otherwise(F.col("p.match"))
    least = F.create_map(*[F.lit(x) for kind, (_, _, n) in KINDS.items() for x in (kind, n)])
    spans = (
        placed.withColumn("value", value)
        .where(F.length("value") >= least[F.col("kind")])
        .select(
            "row", "repository", "owner", "rank", "kind",
            (F.col("end") - length).alias("start"), "end", F.sha2("value", 256).alias("digest"),
        )
    )
    held = _holders(spans)
    known = join_spread(spans, held, ["digest"], spread_by=F.col("row"))
    live = (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    by_row = (
        known.groupBy("row")
        .agg(
            F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end", "repositories", "owners", live.alias("live")))).alias("found"),
            F.count_if(live).alias("n_live"),
            F.count_if(~live).alias("n_copied"),
        )
    )
    none = F.expr("array()").cast(by_row.schema["found"].dataType)
    return (
        scanned.select("row", "id")
        .join(by_row, "row", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("found", none).alias("found"),
            F.coalesce("n_live", F.lit(0)).alias("n_live"),
            F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
        )
    )


def _holders(spans: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each value, counted in steps so that no value's rows meet in one task."""
    return (
        spans.groupBy("digest", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("digest", "owner").agg(F.sum("one").alias("repositories"))
        .groupBy("digest").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))
    )


def span_list(found: Column) -> Column:
    """Spans as text: kind:start:end, by start, joined by commas."""
    return F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
