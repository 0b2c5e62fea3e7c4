"""A manifest of a dataset as hash trees, with a proof for every row.

Each row is a leaf.  The leaves of a group, in order, form a tree whose nodes
hash runs of consecutive children, and the group roots form one more tree above
them.  The nodes of every level stand on the row of their first leaf, so lag and
lead at fixed offsets reach a node's siblings, masked by the node's slot in its
run and by the length of the run; the row of a run's first child hashes the
parent.  A tree is cut into aligned blocks of leaves, so no task sorts a whole
group, however large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import stored

BLOCK_LEAVES = 1024  # a window sorts at most about this many nodes
STEP = "struct<before:string,after:string>"  # digests left and right of a node in its run


def digest(text: Column) -> Column:
    """SHA-256 of a text as lower-case hexadecimal digits."""
    return F.sha2(F.encode(text, "utf-8"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: ``-`` for null, else length in bytes, a colon and the value."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(F.concat(*[field(v) for v in values]))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the leaf up, each run from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def _numbered(nodes: DataFrame, order: list[str], label: str) -> DataFrame:
    """Add ``pos``, from 0 within each ``tree``, and ``n``, the tree's number of nodes.

    Rows are range-partitioned and numbered inside each partition; only the
    partitions' sizes per tree are added up.
    """
    placed = stored(
        nodes.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}),
        label,
    )
    sizes = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        F.col("tree").alias("_tree"),
        F.col("part").alias("_part"),
        (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(tree).alias("n"),
    )
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part"))
    return placed.join(sizes, same).withColumn("pos", F.col("at") + F.col("shift")).drop("part", "at", "shift", "_tree", "_part")


def _levels(nodes: DataFrame, width: int, height: int) -> DataFrame:
    """Hash ``height`` levels inside blocks of ``width ** height`` nodes.

    Adds ``block``, ``steps`` (each row's path inside its block) and, on a
    block's first row, ``top``, the block's own node.
    """
    span = width**height
    rows = nodes.withColumns({"block": F.floor(F.col("pos") / span), "slot": F.col("pos") % span, "top": F.col("node")})
    block = Window.partitionBy("tree", "block").orderBy("slot")
    steps = []
    for level in range(height):
        size = width**level  # leaves under a node of this level
        run_slot = F.floor(F.col("slot") / size) % width
        is_node = F.col("slot") % size == 0
        has_parent = F.col("n") > size  # several nodes remain on this level
        none = F.lit("")
        before = [F.when(run_slot >= i, F.lag("top", i * size).over(block)).otherwise(none) for i in range(width - 1, 0, -1)]
        after = [F.when(run_slot + i < width, F.lead("top", i * size).over(block)).otherwise(none) for i in range(1, width)]
        rows = rows.withColumns({
            "before": F.concat(*[F.coalesce(c, none) for c in before]),
            "after": F.concat(*[F.coalesce(c, none) for c in after]),
        })
        step = F.when(is_node & has_parent, F.struct("before", "after"))
        parent = F.when(has_parent, digest(F.concat("top", "after"))).otherwise(F.col("top"))
        rows = rows.withColumns({f"step{level}": step, "top": F.when(is_node & (run_slot == 0), parent)}).drop("before", "after")
        steps.append(f"step{level}")
    # a row lies under the last node that stands at or before it
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paths = [F.when(F.col("n") > width**level, F.last(name, ignorenulls=True).over(so_far)) for level, name in enumerate(steps)]
    return rows.withColumns({"steps": F.filter(F.array(*paths), lambda s: s.isNotNull())}).drop("slot", *steps)


def _climb(nodes: DataFrame, width: int, height: int, largest: int) -> DataFrame:
    """Add each row's whole ``path`` to the root of its tree, and that ``root``."""
    rows = _levels(nodes, width, height)
    span = width**height
    tops = rows.where(F.col("pos") % span == 0).select(
        "tree", F.col("top").alias("node"), F.col("block").alias("pos"), F.ceil(F.col("n") / span).alias("n")
    )
    if largest > span:
        above = _climb(tops, width, height, -(-largest // span))
    else:
        above = tops.select("tree", "pos", F.array().cast(f"array<{STEP}>").alias("path"), F.col("node").alias("root"))
    above = above.select(F.col("tree").alias("_tree"), F.col("pos").alias("_block"), F.col("path").alias("upper"), "root")
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))
    return rows.join(above, same).withColumn("path", F.concat("steps", "upper")).drop(
        "_tree", "_block", "block", "steps", "upper", "top"
    )


def _height(width: int) -> int:
    """Levels of a block of at most ``BLOCK_LEAVES`` nodes."""
    height = 1
    while width ** (height + 1) <= BLOCK_LEAVES:
        height += 1
    return height


def _tree(nodes: DataFrame, order: list[str], width: int, label: str) -> DataFrame:
    numbered = _numbered(nodes, order, label)
    largest = numbered.agg(F.max("n")).first()[0] or 0
    return _climb(numbered, width, _height(width), largest).drop("pos", "n")


def hash_manifest(rows: DataFrame, leaf: Column, tree: Column, order: list[str], width: int = 2) -> DataFrame:
    """Hash ``rows`` into one tree per value of ``tree`` and a tree over their roots.

    ``leaf`` gives a row's digest.  The leaves of a tree follow ``order``, with
    nulls first.  As long as several nodes remain, each run of ``width``
    consecutive ones (the last may be shorter, even a single node) becomes the
    digest of their hexadecimal texts.  The roots of the trees, by ascending
    ``tree`` with null first, are hashed in the same way.

    Returns the columns of ``rows`` that ``order`` names, all others that are not
    called ``leaf``, ``subroot``, ``root`` or ``path``, and these four: the row's
    digest, its tree's root, the manifest's root, and the steps from leaf to root
    (siblings ``before`` and ``after``), which :func:`folded` follows.

    Rows that are equal in ``order`` are taken by ascending digest, so repeated
    rows give the same manifest in any storage order.  A single row is the root of
    its tree.  An empty table gives an empty result.  Pass only the columns that
    the result needs: texts would travel along.
    """
    kept = [c for c in rows.columns if c not in ("leaf", "subroot", "root", "path")]
    leaves = stored(rows.select(F.struct(*kept).alias("row"), tree.alias("tree"), leaf.alias("node")), "leaves")
    keys = [f"key{i}" for i in range(len(order))]
    keyed = leaves.withColumns({key: F.col("row")[name] for key, name in zip(keys, order)})
    lower = _tree(keyed, [*keys, "node"], width, "numbered-leaves").drop(*keys)
    lower = stored(lower.withColumnsRenamed({"root": "subroot", "path": "lower"}), "leaf-paths")
    subroots = lower.groupBy("tree").agg(F.min("subroot").alias("node"))
    subroots = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "node")
    upper = _tree(subroots, ["group"], width, "numbered-roots").select("group", F.col("path").alias("upper"), "root")
    return lower.join(upper, F.col("tree").eqNullSafe(F.col("group"))).select(
        "row.*", F.col("node").alias("leaf"), "subroot", "root", F.concat("lower", "upper").alias("path")
    )


def with_verdict(manifest: DataFrame, seen: Column) -> DataFrame:
    """Check rows against a manifest: ``folded_root`` is where the digest ``seen`` today and
    the row's stored path lead, and ``verified`` whether that is the manifest's root.

    A null digest, of a row that is gone, is not verified.
    """
    checked = manifest.withColumn("folded_root", folded(seen, F.col("path")))
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
