"""Graph operators over the item-product mapping and the audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from savings_engine.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node hands its smallest neighbour to its larger neighbours."""
    ends = F.array(F.struct(F.col("high"), F.col("low")), F.struct(F.col("low").alias("high"), F.col("high").alias("low")))
    both = edges.select(F.inline(ends)).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("m")).withColumn("m", F.least("m", "node"))
    return (
        both.filter(F.col("other") > F.col("node"))
        .join(least, "node")
        .select(F.col("other").alias("high"), F.col("m").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node hands its smallest neighbour to its smaller neighbours and itself."""
    least = edges.groupBy("high").agg(F.min("low").alias("m"))
    receiver = F.when(F.col("low") > F.col("m"), F.col("low")).otherwise(F.col("high"))
    return edges.join(least, "high").select(receiver.alias("high"), F.col("m").alias("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as two id columns.

    Returns ``node`` and ``component``, the smallest node of its component,
    for every node with an edge to another one; self-edges and edges with a
    NULL end are ignored.

    Alternates large-star and small-star steps, which turn every component
    into a star around its smallest node in a number of rounds that grows
    with the logarithm of its size, whatever the order of the ids.  Every
    round is checkpointed, so lineage stays one round deep.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])

    def keep(df: DataFrame) -> tuple[DataFrame, tuple]:
        """Checkpoint the edges; their number and sum of hashes come with the same job."""
        seen = Observation()
        hashes = F.xxhash64("high", "low").cast("decimal(38,0)")
        kept = df.observe(seen, F.count(F.lit(1)).alias("edges"), F.sum(hashes).alias("hashes")).checkpoint()
        return kept, (seen.get["edges"], seen.get["hashes"])

    ends = edges.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    current, before = keep(ends.distinct())
    while before[0]:
        current, after = keep(_small_star(_large_star(current)))
        if after == before:
            break
        before = after
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def connected_items(edges: DataFrame) -> DataFrame:
    """Connected components of a bipartite item-product graph.

    ``edges`` has columns ``item`` and ``product``.  Returns ``item`` and
    ``component``, the smallest item of its component.  Items sharing a
    product are linked to the product's smallest item, so a product held by
    very many items adds one edge per item.
    """
    edges = edges.select("item", "product").distinct()
    head = edges.groupBy("product").agg(F.min("item").alias("head"))
    components = connected_components(edges.join(head, "product").select("item", "head"))
    return (
        edges.select("item")
        .distinct()
        .join(components, F.col("item") == F.col("node"), "left")
        .select("item", F.coalesce("component", "item").alias("component"))
    )


def audience_overlap(audience: DataFrame, min_shared: int) -> DataFrame:
    """Pairs of offers sharing at least ``min_shared`` distinct members.

    ``audience`` holds distinct (offer_id, membership_id).  A pair can only
    reach ``min_shared`` when both audiences have that many members, so only
    those offers take part (an exact prune).  Members holding the same set of
    such offers are then counted once per set, and pairs are formed per
    distinct set with its member count, not per member.
    """
    sizes = audience.groupBy("offer_id").agg(F.count(F.lit(1)).alias("size"))
    large = sizes.filter(F.col("size") >= min_shared).select("offer_id")
    held = (
        audience.join(large, "offer_id", "left_semi")
        .groupBy("membership_id")
        .agg(F.sort_array(F.collect_list("offer_id")).alias("offers"))
        .filter(F.size("offers") >= 2)
    )
    sets = held.groupBy("offers").agg(F.count(F.lit(1)).alias("members"))
    shared = (
        sets.select("offers", "members", F.posexplode("offers").alias("place", "offer_a"))
        .select("members", "offer_a", F.explode(F.slice("offers", F.col("place") + 2, F.size("offers"))).alias("offer_b"))
        .groupBy("offer_a", "offer_b")
        .agg(F.sum("members").alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )
    size_a = sizes.select(F.col("offer_id").alias("offer_a"), F.col("size").alias("size_a"))
    size_b = sizes.select(F.col("offer_id").alias("offer_b"), F.col("size").alias("size_b"))
    return (
        shared.join(size_a, "offer_a")
        .join(size_b, "offer_b")
        .select(
            "offer_a",
            "offer_b",
            F.col("shared").cast("bigint").alias("shared"),
            (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias(
                "jaccard"
            ),
        )
    )
