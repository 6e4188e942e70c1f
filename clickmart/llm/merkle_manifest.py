"""A hash tree over a table, with a proof for every row.

Rows are leaves in the order of their keys, part by part. Up to eight
neighbouring nodes have a common parent, up to the root of the part; the roots
of the parts are the leaves of one more tree of the same form.

Blocks of 512 leaves hash their own subtrees. From there on, blocks that will
have a common ancestor swap their digests round by round, eight subtrees at a
time, and each of them computes the ancestor itself. So every block ends up
with all siblings above it, and nothing is sent down again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.config import shared_root
from clickmart.llm.columns import broadcast_if_few, scratch_prefix
from clickmart.operators.ranking import global_row_number

FANOUT = 8
BLOCK_LEVELS = 3  # levels of the tree inside a block
SIBLINGS = "array<struct<left:string,right:string>>"


def digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of the values one after another."""
    return F.sha2(F.concat(*values), 256)


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(field, columns))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings of a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def siblings_of(proof: Column) -> Column:
    """All sibling digests of a proof as one text, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def _joined(nodes: Column, start: Column, count: Column) -> Column:
    return F.array_join(F.slice(nodes, start + 1, count), "")


def _ancestors(nodes: DataFrame) -> DataFrame:
    """``root`` and ``above``, the siblings on the way to it, for each node of some trees.

    ``nodes`` has ``tree``, ``node`` (its number in the tree from 0), ``n``
    (nodes of the tree) and ``digest``. In each round a node stands for the
    subtree of ``size`` nodes it lies in and sends that one's digest to its
    counterparts in the seven subtrees beside it; a last subtree with fewer
    nodes sends to several each, so that nobody is left out.
    """
    state = nodes.select("tree", "node", "n", "digest", F.array().cast(SIBLINGS).alias("above"))
    most = nodes.agg(F.max("n")).first()[0] or 0
    size = 1
    while size < most:
        at = F.floor(F.col("node") / size)
        first = at - at % FANOUT
        last = F.least(first + FANOUT - 1, F.floor((F.col("n") - 1) / size))
        nodes_in = lambda subtree, size=size: F.least(F.lit(size).cast("long"), F.col("n") - subtree * size)
        place = F.col("node") % size
        receivers = F.when(place < nodes_in(F.col("to")), F.sequence(place, nodes_in(F.col("to")) - 1, nodes_in(F.col("at"))))
        sent = (
            state.withColumn("at", at)
            .withColumn("to", F.explode(F.sequence(first, last)))
            .withColumn("place", F.explode(receivers))
            .withColumn("receiver", F.col("to") * size + F.col("place"))
        )
        own = F.floor(F.col("node") / size)
        beside = lambda test: F.array_join(F.transform(F.filter("ring", test), lambda x: x["digest"]), "")
        level = F.struct(beside(lambda x: x["at"] < F.col("own")).alias("left"), beside(lambda x: x["at"] > F.col("own")).alias("right"))
        grows = F.col("n") > size
        state = (
            sent.groupBy("tree", F.col("receiver").alias("node"), "n")
            .agg(
                F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("ring"),
                F.max(F.when(F.col("receiver") == F.col("node"), F.col("above"))).alias("above"),
            )
            .withColumn("own", own)
            .select(
                "tree",
                "node",
                "n",
                F.when(grows, F.sha2(F.array_join("ring.digest", ""), 256)).otherwise(F.col("ring")[0]["digest"]).alias("digest"),
                F.when(grows, F.concat("above", F.array(level))).otherwise(F.col("above")).alias("above"),
            )
            .checkpoint()
        )
        size *= FANOUT
    return state.select("tree", "node", F.col("digest").alias("root"), "above")


def _placed(leaves: DataFrame, part: str, order: list[str], p: str) -> DataFrame:
    """``leaves`` with their number in their part and the size of the part, without a task that gets a part whole."""
    tasks = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leaves = leaves.checkpoint()  # the range partitioning below reads its input twice, and digests are small
    rows = leaves.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn(p + "id", F.monotonically_increasing_id())
    rows = rows.checkpoint()
    task, local = F.shiftright(p + "id", 33), F.col(p + "id").bitwiseAND(F.lit((1 << 33) - 1))
    runs = rows.groupBy(F.col(part).alias("part"), task.alias("task")).agg(F.count(F.lit(1)).alias("n"), F.min(local).alias("first"))
    whole = Window.partitionBy("part")
    before = F.coalesce(F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(
        F.col("part").alias(p + "part"),
        F.col("task").alias(p + "task"),
        (F.col("first") - before).alias(p + "shift"),
        F.sum("n").over(whole).alias(p + "n"),
    )
    same_run = F.col(part).eqNullSafe(F.col(p + "part")) & (task == F.col(p + "task"))
    return rows.join(broadcast_if_few(runs), same_run).withColumn(p + "at", local - F.col(p + "shift"))


def _levels(leaves: Column, n: Column) -> list[Column]:
    """Expressions for the nodes of a block, level by level, each from the column of the one before."""

    def parents(nodes: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
        return F.transform(runs, lambda i: F.sha2(_joined(nodes, i * FANOUT, F.lit(FANOUT)), 256))

    return [leaves] + [
        F.when(n > FANOUT**i, parents(F.col(f"level{i}"))).otherwise(F.col(f"level{i}")) for i in range(BLOCK_LEVELS)
    ]


def add_proofs(leaves: DataFrame, part: str = "lang", key: str = "doc_id") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``, replacing columns of these names.

    ``leaves`` has a digest ``leaf``. Rows are ordered by ``part`` and ``key``,
    nulls first, and rows with the same key by their digest, so the order in
    which they are read and the number of tasks don't matter; repeated rows
    are leaves of their own. All other columns stay; they must be of types
    that can be sorted. ``proof`` has the siblings of each level, ``left``
    and ``right`` of the node on the way to the root; see ``folded``. A single
    row is its own root and has an empty proof; an empty table stays empty.
    """
    shared_root(leaves.sparkSession)
    leaves = leaves.drop("subroot", "root", "proof")
    p, columns = scratch_prefix(leaves), leaves.columns
    placed = _placed(leaves, part, [part, key, "leaf"], p)
    block_size = FANOUT**BLOCK_LEVELS
    blocks = placed.groupBy(
        F.col(part).alias("tree"), F.floor(F.col(p + "at") / block_size).alias("node"), F.col(p + "n").alias("n_leaves")
    ).agg(F.sort_array(F.collect_list(F.struct(F.col(p + "at").alias("at"), F.struct(*columns).alias("row")))).alias("rows"))
    for i, level in enumerate(_levels(F.col("rows.row.leaf"), F.col("n_leaves"))):
        blocks = blocks.withColumn(f"level{i}", level)
    blocks = blocks.checkpoint()

    n_blocks = F.ceil(F.col("n_leaves") / block_size)
    tops = _ancestors(blocks.select("tree", "node", n_blocks.alias("n"), F.col(f"level{BLOCK_LEVELS}")[0].alias("digest"))).checkpoint()
    parts = global_row_number(tops.where("node = 0").select(F.col("tree").alias("part"), "root"), [F.col("part")], "node").checkpoint()
    crown = _ancestors(parts.select(F.lit(0).alias("tree"), "node", F.lit(parts.count()).alias("n"), F.col("root").alias("digest")))
    crown = parts.select("part", "node").join(crown.select("node", F.col("root").alias("whole"), F.col("above").alias("crown")), "node")

    def siblings(i: Column) -> Column:
        found = []
        for depth in range(BLOCK_LEVELS):
            nodes, at = F.col(f"level{depth}"), F.shiftright(i, 3 * depth)
            left, right = at % FANOUT, FANOUT - 1 - at % FANOUT
            level = F.struct(_joined(nodes, at - left, left).alias("left"), _joined(nodes, at + 1, right).alias("right"))
            found.append(F.when(F.col("n_leaves") > FANOUT**depth, level))
        return F.concat(F.array_compact(F.array(*found)), "above", "crown")

    def proven(x: Column, i: Column) -> Column:
        own = [x["row"][name].alias(name) for name in columns]
        return F.struct(*own, F.col("root").alias("subroot"), F.col("whole").alias("root"), siblings(i).alias("proof"))

    upper = tops.join(broadcast_if_few(crown.drop("node")), F.col("tree").eqNullSafe(F.col("part")))
    upper = upper.select(F.col("tree").alias("part"), F.col("node").alias("block"), "root", "above", "whole", "crown")
    same_block = F.col("tree").eqNullSafe(F.col("part")) & (F.col("node") == F.col("block"))
    return blocks.join(upper, same_block).select(F.inline(F.transform("rows", proven)))
