"""Merkle manifest of a table of documents, kept as logs of nodes in postorder.

A tree has a leaf for each row of a language, in the order of ``doc_id``; pairs
of consecutive nodes are hashed into the next level, a last node without a
partner alone. The trees' tops are the leaves of one more tree. Trees are built
in aligned blocks of ``2 ** BLOCK_BITS`` nodes: a builder appends each node to
the block's log as soon as all below it is there. Where a node lies then follows
from the sizes of the subtrees before it, so a proof reads its siblings from the
log by position. The tops of blocks are the leaves of the blocks above them.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.running import with_running_total
from wayfarer.llm.saved import saved
from wayfarer.operators.lookup import broadcast_if_bounded

# A builder's block holds two to this power of nodes.
BLOCK_BITS = 10
# Characters of a digest.
DIGEST = 64
# What a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(changed: dict[str, str] | None = None) -> Column:
    """SHA-256 of a row: each field's length in bytes, a colon and its value, or ``-`` for a null.

    ``changed`` names other columns that some of the fields are read from.
    """
    values = [F.col((changed or {}).get(name, name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def position(level: int, index: int, leaves: int) -> int:
    """Place in the log of a node ``level`` steps above the leaves.

    The first ``m`` leaves complete ``2 * m`` nodes less the ones among the
    binary digits of ``m``; a node follows its last leaf by its level.
    """
    last = min((index + 1) << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def append_log(leaves: Sequence[str], levels: int) -> list[str]:
    """The nodes of a tree of ``levels`` levels above ``leaves``, each as soon as all below it is there."""
    log, waiting = [], [""] * (levels + 1)
    for index, node in enumerate(leaves):
        at_end = index == len(leaves) - 1
        log.append(node)
        level = 0
        while level < levels and (index & 1 or at_end):
            node = joined(waiting[level], node) if index & 1 else joined(node)
            log.append(node)
            level, index = level + 1, index >> 1
        waiting[level] = node
    return log


def levels_above(leaves: int, more: bool) -> int:
    """Levels that a block of ``leaves`` nodes has above them; with ``more`` blocks beside it, it has all."""
    return BLOCK_BITS if more else (leaves - 1).bit_length()


def siblings(log: str, index: int, leaves: int, levels: int) -> list[str]:
    """From a leaf to the top its partner on each level, after ``<`` or ``>`` for its side; empty where it has none."""
    path = []
    for level in range(levels):
        other = index ^ 1
        if other << level < leaves:
            at = DIGEST * position(level, other, leaves)
            path.append("<>"[other > index] + log[at : at + DIGEST])
        else:
            path.append("")
        index >>= 1
    return path


def folded(leaf: str, path: list[str]) -> str:
    """The top that a leaf and the partners on its way give."""
    for other in path:
        leaf = joined(other[1:], leaf) if other[:1] == "<" else joined(leaf, other[1:])
    return leaf


def build_block(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
    """One block's log and top node."""
    nodes = nodes.sort_by("number")
    more = nodes.column("size")[0].as_py() > 1 << BLOCK_BITS
    log = append_log(nodes.column("digest").to_pylist(), levels_above(nodes.num_rows, more))
    return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "leaves": [nodes.num_rows], "more": [more], "log": ["".join(log)], "top": [log[-1]]})


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (``tree`` and the columns ``order``) with their ``number`` within their tree, from 0.

    Rows are dealt out by ranges, however large a tree is; ``order`` must be total.
    """
    dealt = rows.repartitionByRange("tree", *order).withColumns({"bucket": F.spark_partition_id(), "one": F.lit(1).cast("long")})
    return with_running_total(saved(dealt, "manifest_ranges"), "tree", "bucket", order, "one", "number").drop("bucket", "one")


def build(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the trees over ``nodes`` (``tree, number, digest``), lowest first: ``tree, block, leaves, more, log, top``."""
    steps = []
    while not steps or not steps[-1].where("more").isEmpty():
        if steps:
            nodes = steps[-1].where("more").select("tree", F.col("block").alias("number"), F.col("top").alias("digest"))
        sizes = nodes.groupBy("tree").agg(F.count("*").alias("size"))
        blocks = nodes.join(broadcast_if_bounded(sizes), "tree").withColumn("block", F.shiftright("number", BLOCK_BITS))
        schema = "tree string, block long, leaves long, more boolean, log string, top string"
        steps.append(saved(blocks.groupBy("tree", "block").applyInArrow(build_block, schema), "manifest_log"))
    return steps


def read_paths(key: tuple[pa.Scalar, ...], nodes: pa.Table, block: pa.Table) -> pa.Table:
    """Each node with its path to the root: partners within the block, then those of the block itself."""
    log, above, leaves = (block.column(c)[0].as_py() for c in ("log", "above", "leaves"))
    levels = levels_above(leaves, block.column("more")[0].as_py())
    own = (1 << BLOCK_BITS) - 1
    paths = [siblings(log, n & own, leaves, levels) + above for n in nodes.column("number").to_pylist()]
    return nodes.append_column("path", pa.array(paths, pa.list_(pa.string())))


def with_paths(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """``nodes`` with column ``path``, read from their blocks, which carry their own as ``above``."""
    own = nodes.withColumn("block", F.shiftright("number", BLOCK_BITS))
    pairs = own.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
    return pairs.applyInArrow(read_paths, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in own.schema)}, path array<string>").drop("block")


def proofs(nodes: DataFrame, steps: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """``nodes`` (``tree, number`` and others) with the ``path`` from each to the root; ``above`` has those of the trees' tops."""
    highest = steps[0].select("tree").distinct().withColumn("above", F.array().cast("array<string>")) if above is None else above
    inner = None
    for step in range(len(steps) - 1, -1, -1):
        blocks = steps[step].where("not more").join(highest, "tree")
        if inner is not None:
            blocks = blocks.unionByName(steps[step].where("more").join(inner, ["tree", "block"]))
        if step:
            # The blocks of the step below are this step's nodes.
            below = steps[step - 1].where("more").select("tree", F.col("block").alias("number"))
            inner = saved(with_paths(below, blocks), "manifest_paths").select("tree", F.col("number").alias("block"), F.col("path").alias("above"))
    return with_paths(nodes, blocks)


def tops(steps: list[DataFrame]) -> DataFrame:
    """``tree, digest``: the top node of every tree."""
    found = [blocks.where("not more").select("tree", F.col("top").alias("digest")) for blocks in steps]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def refold(batches):
    """The root that follows from ``found``, what a row's digest is now, and its path."""
    for batch in batches:
        roots = [folded(leaf, path) for leaf, path in zip(batch.column("found").to_pylist(), batch.column("path").to_pylist())]
        yield batch.append_column("folded_root", pa.array(roots, pa.string()))


def audit(docs: DataFrame, changed: dict[str, str] | None = None) -> DataFrame:
    """Each document's proof, and whether what is found in its place now still leads to the manifest's root.

    Returns ``doc_id, leaf, subroot, root, path, folded_root, verified``.
    ``subroot`` is the top of the row's language, ``path`` its partners from
    the leaf to the root. ``changed`` names the columns that hold what a copy
    of the data has for some fields; without it the rows are their own copy.
    Nulls are values of their own and come first; repeated rows are separate
    leaves; other columns are ignored; an empty table gives no rows.
    """
    lang = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    rows = docs.select(lang.alias("tree"), "doc_id", leaf_digest().alias("digest"), leaf_digest(changed).alias("found"))
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "manifest_leaves")
    leaves = saved(numbered(rows, ["doc_id", "digest", "found", "row"]), "manifest_numbers")
    steps = build(leaves)
    trees = tops(steps).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    trees = saved(numbered(trees, ["name"]), "manifest_trees")
    upper = build(trees)
    above = saved(proofs(trees, upper).select(F.col("name").alias("tree"), F.col("path").alias("above"), F.col("digest").alias("subroot")), "manifest_subroots")
    found = proofs(leaves, steps, above.drop("subroot"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    found = found.mapInArrow(refold, f"{schema}, folded_root string").join(broadcast_if_bounded(above.select("tree", "subroot")), "tree")
    root = tops(upper).agg(F.max("digest")).first()[0]  # there is one at most
    found = found.withColumn("root", F.lit(root).cast("string"))
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def audit_digests(docs: DataFrame, changed: dict[str, str] | None = None) -> DataFrame:
    """``audit`` with one digest, ``proof_sha256``, in place of each path."""
    proof = F.sha2(F.array_join(F.transform("path", lambda p: F.substring(p, 2, DIGEST)), ""), 256)
    return audit(docs, changed).select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root", "verified")
