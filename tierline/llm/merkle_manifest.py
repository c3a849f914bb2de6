"""A Merkle tree over a dataset, with a proof for every document.

A document's leaf is a hash of its columns. The leaves of a source, in order
of their ids, form a tree in which up to 16 neighbours are hashed together;
the roots of all sources form one more tree, whose root stands for the whole
dataset. A document is proven by its *witness*: the neighbours' digests on the
way up. With them, a copy of the document found elsewhere either leads to the
same root or has been changed.

Nodes are appended in order. A node's witness grows as its siblings arrive:
when a run of 16 is full, each of the 16 gets the digests of the others, and
the run's hash is appended one level up, where its own witness is shared by
all below it. Aligned blocks of leaves are such trees of their own, built by
tasks in parallel, and the blocks' roots are appended to the next tree in the
same way. So no task holds more than one block, however large a source is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.sources import read_input, written

#: Nodes that are hashed together.
FAN_OUT = 16
#: Levels that one task builds: blocks of 4,096 nodes.
BLOCK_LEVELS = 3
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Node:
    """A digest, and what stands before and after it in its run."""

    __slots__ = ("digest", "before", "after", "parent")

    def __init__(self, digest: str):
        self.digest, self.before, self.after, self.parent = digest, "", "", None


class GrowingTree:
    """A tree to which nodes are appended; ``open`` has one unfinished run a level."""

    def __init__(self):
        self.open: list[list[Node]] = []

    def append(self, digest: str) -> Node:
        node = Node(digest)
        self._add(node, 0)
        return node

    def _add(self, node: Node, level: int) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == FAN_OUT:
            self._close(level)

    def _close(self, level: int) -> None:
        """Give the run's nodes their siblings and append their hash one level up."""
        run, self.open[level] = self.open[level], []
        siblings = "".join(node.digest for node in run)
        parent = Node(digest(siblings))
        for i, node in enumerate(run):
            node.before, node.after, node.parent = siblings[: 64 * i], siblings[64 * i + 64 :], parent
        self._add(parent, level + 1)

    def finish(self, levels: int | None = None) -> Node:
        """Close short runs up to the root; with ``levels``, up to that height in any case."""
        level = 0
        while level != levels:
            alone = len(self.open[level]) == 1 and not any(self.open[level + 1 :])
            if levels is None and alone:
                break
            if self.open[level]:
                self._close(level)
            level += 1
        return self.open[level][0]


def witness(node: Node) -> list[tuple[str, str]]:
    """The siblings before and after each node from ``node`` up to its root."""
    steps = []
    while node.parent:
        steps.append((node.before, node.after))
        node = node.parent
    return steps


def folded(leaf: str, steps: Iterable[tuple[str, str]]) -> str:
    """The root to which a leaf leads with its witness."""
    for before, after in steps:
        leaf = digest(before + leaf + after)
    return leaf


def _grown(nodes: pa.Table) -> tuple[list[Node], Node]:
    """Build one block; it has its full height if its tree goes on above it."""
    tree = GrowingTree()
    leaves = [tree.append(d) for d in nodes.column("digest").to_pylist()]
    return leaves, tree.finish(nodes.column("height")[0].as_py())


# ----------------------------------------------------------------- on Spark

_STEPS = "steps array<struct<before: string, after: string>>"


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Add each node's ``block``, and the block's ``height`` if its tree goes on above it."""
    block = FAN_OUT**levels
    return nodes.withColumn("block", F.expr(f"position div {block}")).withColumn(
        "height", F.when(F.col("size") > block, levels)
    )


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position`` in the node's tree by ``order`` and the ``size`` of the tree.

    Rows are range-partitioned, so a tree of any size is spread over many
    tasks; what the partitions before hold of it comes from one count each.
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = ["tree", *order]
    # Consecutive within a partition, with the partition's number in the upper bits.
    placed = nodes.repartitionByRange(parts, *by).sortWithinPartitions(*by)
    placed = written(placed.withColumn("at", F.monotonically_increasing_id()), "placed")
    part = F.shiftright("at", 33).alias("part")
    shares = placed.groupBy("tree", part).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select(
        "tree",
        "part",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
    )
    return (
        placed.withColumn("part", part)
        .join(shares, ["tree", "part"])
        .withColumn("position", F.col("at") + F.col("shift"))
        .drop("part", "shift", "at")
    )


def _block_root(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("position")
    _, top = _grown(nodes)
    return nodes.select(["tree", "block", "size"]).slice(0, 1).append_column("digest", pa.array([top.digest], pa.string()))


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, their blocks' roots, those roots' blocks and so on, up to one root a tree."""
    rounds = [_in_blocks(nodes, levels)]
    largest = nodes.select(F.max("size")).first()[0] or 0
    while largest > 1 or len(rounds) == 1:
        blocks = rounds[-1].select("tree", "block", "height", "position", "size", "digest").groupBy("tree", "block")
        tops = blocks.applyInArrow(_block_root, "tree string, block bigint, size bigint, digest string")
        tops = tops.withColumnRenamed("block", "position")
        # A tree has as many block roots as it has blocks.
        tops = tops.withColumn("size", F.ceil(F.col("size") / FAN_OUT**levels))
        rounds.append(_in_blocks(written(tops, "block-roots"), levels))
        largest = -(-largest // FAN_OUT**levels)
    return rounds


def _handed_down(nodes: DataFrame, above: DataFrame, give: Callable, schema: str) -> DataFrame:
    """Give each block the witness of its root, which ``above`` has by tree and position."""
    above = above.withColumnRenamed("position", "block")
    return nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(give, schema)


def _steps_above(above: pa.Table) -> list[tuple[str, str]]:
    return [(s["before"], s["after"]) for s in above.column("steps")[0].as_py()]


def _with_witness(key: str) -> Callable:
    """Each node of a block with its witness up to the root, under the name ``key``."""

    def give(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        leaves, _ = _grown(nodes)
        upper = _steps_above(above)
        steps = [[{"before": b, "after": a} for b, a in witness(leaf) + upper] for leaf in leaves]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return pa.table({
            "tree": nodes.column(key).cast(pa.string()),
            "position": nodes.column("position") if key == "tree" else pa.array([0] * len(nodes), pa.int64()),
            "steps": pa.array(steps, kind),
        })

    return give


def _descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Witnesses of the lowest block roots, from those of the trees' roots."""
    for nodes in rounds[-2:0:-1]:
        tops = written(
            _handed_down(nodes, tops, _with_witness("tree"), f"tree string, position bigint, {_STEPS}"), "witnesses"
        )
    return tops


def _proofs(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("position")
    leaves, _ = _grown(nodes)
    upper = _steps_above(above)
    proofs, roots = [], []
    for leaf, found in zip(leaves, nodes.column("found").to_pylist()):
        steps = witness(leaf) + upper
        proofs.append(digest("".join([b + a for b, a in steps])))
        roots.append(folded(found, steps))
    return pa.table({
        "doc_id": nodes.column("doc_id"),
        "tree": nodes.column("tree").cast(pa.string()),
        "leaf": nodes.column("digest").cast(pa.string()),
        "proof_sha256": pa.array(proofs, pa.string()),
        "folded_root": pa.array(roots, pa.string()),
    })


def leaf(documents: DataFrame, text: str = "text") -> Column:
    """SHA-256 of a document's columns, each with its length so that none can run into the next."""
    values = [F.col(text if c == "text" else c).cast("string") for c in COLUMNS]
    parts = [
        F.when(v.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v))
        for v in values
    ]
    return F.sha2(F.concat(*parts), 256)


def verified_manifest(documents: DataFrame, found_text: str = "text", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Prove every document, and check the copy whose text is in ``found_text``.

    Returns one row per document: ``doc_id``, ``leaf``, the ``subroot`` of its
    source, the ``root`` of all, ``proof_sha256`` (the hash of its witness),
    ``folded_root`` (where the copy leads with that witness) and ``verified``
    (whether that is the root).

    A task builds ``block_levels`` levels of a tree, which changes no result.
    Documents need the columns ``doc_id``, ``source``, ``lang``, ``n_chars``
    and ``text``; others are ignored. A null value differs from an empty one.
    Documents without a source form a source of their own, which comes first.
    Repeated ids, null ones too, are leaves of their own, in order of their
    digests. No documents give no rows.
    """
    # Null sources sort first; all others keep their order by bytes.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    found = leaf(documents, found_text).alias("found")
    leaves = written(
        documents.select(tree, F.col("doc_id").cast("bigint").alias("doc_id"), leaf(documents).alias("digest"), found),
        "leaves",
    )
    leaves = written(_numbered(leaves, ["doc_id", "digest"]), "numbered-leaves")
    rounds = _climb(leaves, block_levels)
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = written(_numbered(subroots, ["source"]), "sources")
    upper = _climb(sources, block_levels)

    top = upper[-1].select("tree", "position", F.array().cast(_STEPS.removeprefix("steps ")).alias("steps"))
    above_sources = _descend(upper, top)
    tops = written(
        _handed_down(upper[0], above_sources, _with_witness("source"), f"tree string, position bigint, {_STEPS}"),
        "witnesses",
    )
    proofs = _handed_down(
        rounds[0],
        _descend(rounds, tops),
        _proofs,
        "doc_id bigint, tree string, leaf string, proof_sha256 string, folded_root string",
    )
    root = upper[-1].select("digest").scalar()
    return (
        proofs.join(sources.select(F.col("source").alias("tree"), F.col("digest").alias("subroot")), "tree")
        .select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root")
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def run_verified_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove all ``documents`` and check them against themselves."""
    return verified_manifest(read_input(spark, data_dir, "documents"))
