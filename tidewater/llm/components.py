"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (``a``, ``b``) with one node of their component.

    Each round points every node at the first of its neighbours and itself in a
    random order, then at the node that one points at, and replaces the links by
    links between those.  Stars vanish in two rounds and chains shrink by a
    constant share, so a component comes down to one node in a few rounds.  Every round reads and writes tables; no component
    is gathered anywhere.  Returns ``node`` and ``component`` for nodes that have
    a link to another node.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    members = None
    while not links.isEmpty():
        parents = stored(
            links.union(links.select("b", "a"))
            .groupBy(F.col("a").alias("node"))
            .agg(F.min_by("b", F.xxhash64("b")).alias("parent"))
            .withColumn("parent", F.when(F.xxhash64("parent") < F.xxhash64("node"), F.col("parent")).otherwise(F.col("node"))),
            "parents",
        )
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        parents = stored(parents.join(above, "parent").select("node", F.col("grandparent").alias("parent")), "parents")
        if members is None:
            members = parents.withColumnRenamed("parent", "component")
        else:
            step = parents.select(F.col("node").alias("component"), "parent")
            members = members.join(step, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")
            )
            members = stored(members, "members")
        left = parents.select(F.col("node").alias("a"), F.col("parent").alias("new_a"))
        right = parents.select(F.col("node").alias("b"), F.col("parent").alias("new_b"))
        moved = links.join(left, "a").select("new_a", "b").join(right, "b")
        links = stored(
            moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .where("a <> b")
            .distinct(),
            "links",
        )
    if members is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members
