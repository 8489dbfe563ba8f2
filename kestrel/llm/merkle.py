"""A Merkle manifest of a table: one digest for all rows, and a proof for each of them.

Every row is a leaf. The leaves of a group (a language, say) form a tree in which eight consecutive nodes
have one parent, and the groups' roots form a tree of the same kind above them. Any row can then be checked
against the root alone, given the nodes beside its path.

Leaves are numbered by a range sort, so a group of any size spreads over many tasks, and are dealt out in
blocks of 4,096 consecutive ones. A block derives its own inner nodes. What it lacks for its proofs are the
neighbours of its path further up: it names the places of these nodes, once for all its leaves (an octopus
multiproof), fetches them with one join, and expands the proof of each leaf by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from kestrel.llm.common import checkpointed, restored

#: Children of a node, and the levels that a block derives by itself.
ARITY, LEVELS = 8, 4
BLOCK = ARITY**LEVELS
#: The tree above the groups' roots.
TOP = "top"

NODES = "tree string, level int, place bigint, digest string"


def digest(parts: Sequence[str]) -> str:
    """The SHA-256 of joined texts, as lowercase hex."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(values: Sequence[Column]) -> Column:
    """The leaf of a row: the digest of its values, each as ``length in bytes:value``, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def group_name(group: Column) -> Column:
    """A name without nulls that sorts as ``group`` does, null first."""
    return F.coalesce(F.concat(F.lit("="), group), F.lit(""))


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, the number of each row within its ``tree`` in ``order``, and ``size``, the tree's rows.

    Rows are sorted by range, so a large tree is spread over tasks; only counts per task and tree are summed up.
    """
    order = ["tree", *order]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = checkpointed(ranged.withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", 33)
    runs = ranged.groupBy("tree", task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "_task", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    placed = ranged.withColumn("_task", task).join(runs, ["tree", "_task"])
    return placed.withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")


def sizes(size: int) -> list[int]:
    """How many nodes each level of a tree with ``size`` leaves has, up to its root."""
    found = [size]
    while found[-1] > 1:
        found.append(-(-found[-1] // ARITY))
    return found


def inner_nodes(level: int, size: int, digests: Sequence[str]) -> list[list[str]]:
    """The nodes of a block that starts on a block's border: its own ``level``, then those above it.

    ``size`` is the number of leaves of the whole tree, which says where its root is.
    """
    found = [list(digests)]
    for _ in range(min(LEVELS, len(sizes(size)) - 1 - level)):
        below = found[-1]
        found.append([digest(below[i:i + ARITY]) for i in range(0, len(below), ARITY)])
    return found


def missing_places(level: int, place: int, size: int) -> list[tuple[int, int]]:
    """The (level, place) of all nodes beside the path from the given node to the root of its tree."""
    found = []
    for above, width in enumerate(sizes(size)[level:-1], level):
        first = place - place % ARITY
        found += [(above, beside) for beside in range(first, min(first + ARITY, width)) if beside != place]
        place //= ARITY
    return found


def tree_nodes(leaves: DataFrame, keep_inner: bool) -> DataFrame:
    """The nodes of all trees above their blocks: NODES and the tree's ``size``.

    ``leaves`` has tree, place, size and digest. With ``keep_inner``, the nodes within the blocks are there too.
    """
    schema = f"{NODES}, size bigint"

    def derive(level: int, keep: bool):
        def nodes(key: tuple, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("place")
            first, size = rows["place"][0].as_py(), rows["size"][0].as_py()
            found = inner_nodes(level, size, rows["digest"].to_pylist())
            kept = [
                {"tree": key[0].as_py(), "level": level + up, "place": first // ARITY**up + i, "digest": node, "size": size}
                for up, each in enumerate(found) if up == len(found) - 1 or (keep and (up or not level))
                for i, node in enumerate(each)
            ]
            return pa.Table.from_pylist(kept, pa.schema([("tree", pa.string()), ("level", pa.int32()), ("place", pa.int64()),
                                                         ("digest", pa.string()), ("size", pa.int64())]))
        return nodes

    block = F.expr(f"place div {BLOCK}").alias("block")
    level, current = 0, leaves.select("tree", "place", "digest", "size")
    found = None
    while True:
        nodes = checkpointed(current.groupBy("tree", block).applyInArrow(derive(level, keep_inner or level > 0), schema))
        found = nodes if found is None else found.union(nodes)
        level += LEVELS
        current = nodes.where((F.col("level") == level) & (F.col("size") > ARITY**level))
        if current.isEmpty():
            return found


def roots(nodes: DataFrame) -> DataFrame:
    """The root of every tree: tree and digest."""
    return nodes.groupBy("tree").agg(F.max_by("digest", "level").alias("digest"))


def manifest(
    rows: DataFrame, group: Column, order: Sequence[str], leaf: Column, claim: Column | None = None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Prove every row of a table: ``keep``, and leaf, subroot, root, proof_sha256, folded_root and verified.

    ``leaf`` is the row's digest (see :func:`row_digest`). Rows with the same ``group`` form a tree, in ``order``
    (nulls first; ties by digest, so repeated rows all stay); groups are in byte order, null first. ``proof_sha256``
    is the digest of the proof, the nodes beside the row's path from bottom to top. ``folded_root`` is what the
    proof gives for ``claim``, the digest of the row as someone else holds it (``leaf`` by default), and
    ``verified`` whether that is the root. An empty table has no rows and no root. Columns of these names in
    ``keep`` are replaced.
    """
    kept = rows.select(*[f"`{c}`" for c in keep])
    by = {f"_by{i}": F.col(f"`{c}`") for i, c in enumerate(order)}
    named = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), group_name(group).alias("tree"),
        leaf.alias("digest"), (leaf if claim is None else claim).alias("claim"), *[column.alias(name) for name, column in by.items()],
    )
    leaves = numbered(named, [*by, "digest"]).drop(*by)
    nodes = tree_nodes(leaves, keep_inner=False)
    groups = numbered(roots(nodes).select(F.lit(TOP).alias("tree"), "digest", F.col("tree").alias("name")), ["name"])
    top = tree_nodes(groups, keep_inner=True)
    root = roots(top).first()
    found = proved(leaves, nodes, groups, top)
    results = {name: F.col(name) for name in ("leaf", "subroot")} | {"root": F.lit(root and root["digest"])}
    results |= {name: F.col(name) for name in ("proof_sha256", "folded_root")}
    return found.select(*restored(kept, results | {"verified": F.col("folded_root") == results["root"]}))


@F.arrow_udf(ArrayType(StructType([StructField("level", IntegerType()), StructField("place", LongType())])))
def lacking(level: pa.Array, place: pa.Array, size: pa.Array) -> pa.Array:
    """:func:`missing_places` of each row."""
    found = [missing_places(*each) for each in zip(level.to_pylist(), place.to_pylist(), size.to_pylist())]
    kind = pa.list_(pa.struct([("level", pa.int32()), ("place", pa.int64())]))
    return pa.array([[{"level": a, "place": b} for a, b in each] for each in found], kind)


def fetched(paths: DataFrame, key: Sequence[str], tree: Column, nodes: DataFrame, name: str) -> DataFrame:
    """``paths`` with the nodes of ``tree`` at their ``places``, by level and place, in the array ``name``."""
    wanted = paths.select(*[F.col(c).alias(f"_{c}") for c in key], tree.alias("tree"), F.inline("places"))
    found = wanted.join(nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"])
    listed = found.groupBy(*[F.col(f"_{c}").alias(c) for c in key]).agg(
        F.sort_array(F.collect_list(F.struct("level", "place", "digest"))).alias(name)
    )
    return paths.drop("places").join(listed, list(key), "left")


def proved(leaves: DataFrame, nodes: DataFrame, groups: DataFrame, top: DataFrame) -> DataFrame:
    """Fetch what each block lacks, and expand the proofs of its leaves."""
    group = groups.select(F.col("name").alias("tree"), F.col("place").alias("group_place"), F.col("size").alias("n_groups"), F.col("digest").alias("subroot"))
    group = fetched(group.withColumn("places", lacking(F.lit(0), "group_place", "n_groups")), ["tree"], F.lit(TOP), top, "beside_group")
    dealt = leaves.withColumn("block", F.expr(f"place div {BLOCK}"))
    blocks = dealt.groupBy("tree", "block").agg(F.first("size").alias("size"))
    blocks = blocks.withColumn("places", lacking(F.lit(LEVELS), "block", "size"))
    needs = fetched(blocks, ["tree", "block"], F.col("tree"), nodes, "beside").join(group, "tree")
    needs = needs.withColumnsRenamed({"tree": "of_tree", "block": "of_block"})
    texts = ("leaf", "subroot", "proof_sha256", "folded_root")
    schema = StructType([leaves.schema["row"], *[StructField(name, StringType()) for name in texts]])
    return dealt.groupBy("tree", "block").cogroup(needs.groupBy("of_tree", "of_block")).applyInArrow(expanded, schema)


def runs_above(beside: list[dict] | None, level: int, place: int, size: int) -> Iterator[tuple[int, list[str]]]:
    """Each run on the path from a node to its root: the place of the path's own node, and the other nodes."""
    for above in range(level, len(sizes(size)) - 1):
        yield place % ARITY, [node["digest"] for node in beside or [] if node["level"] == above]
        place //= ARITY


def expanded(leaves: pa.Table, needs: pa.Table) -> pa.Table:
    """The proofs of one block's leaves, each folded with the row's claim."""
    leaves, need = leaves.sort_by("place"), needs.to_pylist()[0]
    inner = inner_nodes(0, need["size"], leaves["digest"].to_pylist())
    above = [*runs_above(need["beside"], LEVELS, need["of_block"], need["size"]),
             *runs_above(need["beside_group"], 0, need["group_place"], need["n_groups"])]
    proofs, folded = [], []
    for i, node in enumerate(leaves["claim"].to_pylist()):
        path = []
        for level in inner[:-1]:
            first = i - i % ARITY
            path.append((i % ARITY, level[first:i] + level[i + 1:first + ARITY]))
            i //= ARITY
        path += above
        proofs.append(digest([beside for _, run in path for beside in run]))
        for at, run in path:
            node = digest([*run[:at], node, *run[at:]])
        folded.append(node)
    return pa.table({
        "row": leaves["row"], "leaf": leaves["digest"], "subroot": pa.repeat(need["subroot"], len(leaves)),
        "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string()),
    })
