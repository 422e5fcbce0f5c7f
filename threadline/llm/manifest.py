"""A Merkle manifest of a document table: one digest for the whole, and a proof for every document.

The documents of each source are the leaves of a tree, ordered by id, and the roots of these trees
are the leaves of one more tree, ordered by source. Up to `WIDTH` neighbours share a parent.

Both trees are worked through by time-forward processing. A message carries a label (level, tree,
position) and waits in a queue on shared storage, which Spark keeps sorted by label. Going up, nodes
send their digests to the label of their parent. Going down, parents send each child what its proof
needs from all levels above. The queue is emptied level by level, so the number of passes grows only
with the logarithm of the table, and no task sees more than its range of labels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

WIDTH = 16
DIGEST = 64
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: One entry per level: a node's place among its neighbours, and their digests in order.
STEPS = "array<struct<slot: int, others: string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def record_digest(*values: Column) -> Column:
    """Digest of a row, every value after its length in bytes, so that no two rows look alike; null is `-`."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def in_ascii_lower_case(text: Column) -> Column:
    return F.translate(text, CAPITALS, CAPITALS.lower())


def numbered(nodes: DataFrame, path: str, *order: str) -> DataFrame:
    """Adds `position` (from 0) in each `tree` by `order`, and `size`, the nodes of the tree.

    Tasks hold ranges of the whole order, so a tree of any size is numbered by many of them.
    """
    nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(path)
    stored = nodes.sparkSession.read.parquet(path)
    tree = Window.partitionBy("tree")
    ranges = stored.groupBy("tree", F.shiftright("row", 33).alias("range")).agg(
        F.min("row").alias("first"), F.count("*").alias("rows")).withColumns({
            "before": F.coalesce(F.sum("rows").over(tree.orderBy("range").rowsBetween(
                Window.unboundedPreceding, -1)), F.lit(0)),
            "size": F.sum("rows").over(tree)})
    return stored.withColumn("range", F.shiftright("row", 33)).join(ranges, ["tree", "range"]).withColumn(
        "position", F.col("row") - F.col("first") + F.col("before")).drop("row", "range", "first", "before", "rows")


def climb(nodes: DataFrame, queue: str) -> tuple[list[DataFrame], DataFrame]:
    """The parents of every level, each with its children, and (tree, level, digest) of the roots.

    `nodes` has tree, size, position and digest; its other columns stay with the children.
    """
    spark = nodes.sparkSession
    largest, levels, roots = nodes.agg(F.max("size")).first()[0] or 0, [], []
    while True:
        roots.append(nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("level"), "digest"))
        if largest <= 1:
            return levels, reduce(DataFrame.unionAll, roots)
        kept = [c for c in nodes.columns if c not in ("tree", "size", "position", "children")]
        messages = nodes.where("size > 1").select(
            "tree", F.ceil(F.col("size") / WIDTH).alias("size"), F.floor(F.col("position") / WIDTH).alias("position"),
            F.struct((F.col("position") % WIDTH).cast("int").alias("slot"), *kept).alias("child"))
        messages.repartitionByRange("tree", "position").groupBy("tree", "position", "size").agg(
            F.array_sort(F.collect_list("child")).alias("children")).withColumn(
            "digest", digest(F.array_join("children.digest", ""))).write.parquet(f"{queue}/level={len(levels)}")
        nodes = spark.read.parquet(f"{queue}/level={len(levels)}")
        levels.append(nodes)
        largest = -(-largest // WIDTH)


def descend(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with `steps`, their way to the top from below, and the other columns of `roots`.

    `roots` has tree, level and steps, the way from there on.
    """
    passed = [c for c in roots.columns if c not in ("tree", "level", "steps")]
    arrived = roots.limit(0).select("tree", F.lit(0).cast("long").alias("position"), "steps", *passed)
    for level in range(len(levels), 0, -1):
        tops = roots.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("position"), "steps", *passed)
        others = F.array_join(F.transform(F.filter("children", lambda c: c["slot"] != F.col("slot")),
                                          lambda c: c["digest"]), "")
        arrived = levels[level - 1].select("tree", "position", "children").join(
            arrived.unionByName(tops), ["tree", "position"]).select(
            "tree", F.col("position").alias("parent"), "steps", "children", *passed, F.inline("children")).select(
            "tree", (F.col("parent") * WIDTH + F.col("slot")).alias("position"),
            F.concat(F.array(F.struct("slot", others.alias("others"))), "steps").alias("steps"), *passed,
            *([c for c in leaves.columns if c not in ("tree", "size", "position")] if level == 1 else []))
    alone = leaves.where("size = 1").drop("size").join(roots.where("level = 0").drop("level"), "tree")
    return arrived.unionByName(alone) if levels else alone


def proof_digest(steps: Column) -> Column:
    """One digest for all neighbours that a proof names, from the leaf's up to the root's."""
    return digest(F.array_join(steps["others"], ""))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda below, s: digest(
        F.substring(s["others"], F.lit(1), s["slot"] * DIGEST), below,
        F.substring(s["others"], s["slot"] * DIGEST + 1, F.lit(WIDTH * DIGEST))))


def proofs(docs: DataFrame, work: str, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
           altered: Column | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, steps, altered_leaf) for every row; `columns` are what a leaf covers.

    `altered` is a text to put in place of each row's own, for trying out whether a proof notices
    it; without one, or where it is null, `altered_leaf` is the leaf itself. Rows without a source
    form the first tree, rows without an id stand first in theirs, and repeated rows are leaves of
    their own. An empty table has no rows and no root. Intermediate tables go to the folder `work`.
    """
    leaf = record_digest(*[F.col(c) for c in columns])
    changed = record_digest(*[altered if c == "text" else F.col(c) for c in columns]) if altered is not None else leaf
    docs.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"), "doc_id",
                leaf.alias("digest"), (F.when(altered.isNotNull(), changed) if altered is not None
                                       else F.lit(None).cast("string")).alias("altered")).write.parquet(f"{work}/leaves")
    leaves = numbered(docs.sparkSession.read.parquet(f"{work}/leaves"), f"{work}/ordered", "doc_id", "digest")
    levels, subroots = climb(leaves, f"{work}/sources")
    subroots = numbered(subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("level").alias("height"), "digest",
        F.col("digest").alias("subroot")), f"{work}/subroots", "of")
    upper, top = climb(subroots, f"{work}/root")
    ways = descend(subroots, upper, top.select(
        "tree", "level", F.col("digest").alias("root"), F.array().cast(STEPS).alias("steps")))
    found = descend(leaves, levels, ways.select(
        F.col("of").alias("tree"), F.col("height").alias("level"), "steps", "subroot", "root"))
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "steps",
                        F.coalesce("altered", "digest").alias("altered_leaf"))
