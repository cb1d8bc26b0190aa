"""Merkle manifest of a dataset: one root digest for a table, and proofs for single rows.

Every row has a leaf digest. The leaves of a part (such as a source), in id order, are hashed in
runs of three, level by level, up to the part's subroot; the subroots are hashed the same way up
to the root. A received row belongs to the table exactly if its leaf folds up to that root.

Parents keep a copy of their hash state before each child. Folding a row resumes the copy at the
row's place and adds its digest and the siblings to the right; what lies to the left is never
hashed again.

Runs of three nest, so the tree is cut into blocks of ``BLOCK`` neighbouring nodes. A block is
hashed by one task, and blocks of blocks follow until one node is left. Paths then travel back
down, from the root to the rows. No task ever sees more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simprep.operators.ordering import global_row_number
from simprep.session import stage_table

#: Nodes that become one parent.
RUN = 3
#: Levels that one task hashes, and the nodes below them.
LEVELS = 9
BLOCK = RUN**LEVELS

PATH = "array<struct<before: string, after: string>>"


class Slot(NamedTuple):
    """A child's place: its parent's hash state before it, and the siblings on both sides."""

    state: hashlib._Hash
    before: bytes
    after: bytes


def slot(before: bytes, after: bytes) -> Slot:
    return Slot(hashlib.sha256(before), before, after)


class Tree:
    """The levels above neighbouring nodes, up to one node."""

    def __init__(self, nodes: Sequence[bytes], levels: int = 0) -> None:
        """With ``levels``, single nodes are hashed on until there are that many levels."""
        self.levels: list[list[Slot]] = []
        while len(nodes) > 1 or len(self.levels) < levels:
            slots, parents = [], []
            for start in range(0, len(nodes), RUN):
                run = nodes[start : start + RUN]
                state = hashlib.sha256()
                for at, child in enumerate(run):
                    slots.append(Slot(state.copy(), b"".join(run[:at]), b"".join(run[at + 1 :])))
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append(slots)
            nodes = parents
        self.top = nodes[0]

    def path(self, position: int) -> Iterator[Slot]:
        """The places of a node's ancestors, its own first."""
        for level in self.levels:
            yield level[position]
            position //= RUN


def fold(digest: bytes, path: Sequence[Slot]) -> bytes:
    """The root that follows if the node at the start of ``path`` has this digest."""
    for place in path:
        state = place.state.copy()
        state.update(digest + place.after)
        digest = state.hexdigest().encode()
    return digest


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256, in hex, of a row's fields: ``-`` for null, else UTF-8 byte count, ``:`` and value."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _block_tree(nodes: pa.Table, block: int) -> tuple[np.ndarray, Tree]:
    """Row positions in tree order, and the tree of one block.

    The first block of a part ends at its last node; the others rise as far as a full block.
    """
    order = np.argsort(nodes["pos"].to_numpy())
    digests = [nodes["digest"][int(i)].as_py().encode() for i in order]
    return order, Tree(digests, LEVELS if block else 0)


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("pos") / F.lit(BLOCK)))


def _tops(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (``part, pos, digest``), their blocks' tops, and so on up to one node per part."""

    def top(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        part, block = (k.as_py() for k in key)
        digest = _block_tree(rows, block)[1].top.decode()
        return pa.table({"part": [part], "pos": pa.array([block], pa.int64()), "digest": [digest]})

    tiers = [nodes]
    while len(tiers) == 1 or not tiers[-1].where(F.col("pos") > 0).isEmpty():
        blocks = _in_blocks(tiers[-1]).select("part", "block", "pos", "digest").groupBy("part", "block")
        tiers.append(stage_table(blocks.applyInArrow(top, "part string, pos long, digest string"), "tree-nodes"))
    return tiers


def _paths_down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Paths to the root for ``nodes``, from those of their blocks in ``above``."""

    def extend(rows: pa.Table, upper: pa.Table) -> pa.Table:
        order, tree = _block_tree(rows, upper["pos"][0].as_py())
        rest = upper["path"][0].as_py()
        paths = [
            [{"before": s.before.decode(), "after": s.after.decode()} for s in tree.path(at)] + rest
            for at in range(len(order))
        ]
        return pa.table(
            {
                "part": rows["part"],
                "pos": rows["pos"].take(order),
                "path": pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))),
                **{name: [upper[name][0].as_py()] * len(order) for name in ("subroot", "root")},
            }
        )

    schema = f"part string, pos long, path {PATH}, subroot string, root string"
    return _with_blocks(nodes, above).applyInArrow(extend, schema)


def _with_blocks(nodes: DataFrame, above: DataFrame):
    upper = above.withColumn("block", F.col("pos"))
    return _in_blocks(nodes).groupBy("part", "block").cogroup(upper.groupBy("part", "block"))


def verify_rows(
    documents: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    received: Mapping[str, str] | None = None,
    id_col: str = "doc_id",
    part_col: str = "source",
) -> DataFrame:
    """The manifest of ``documents``, and whether each row arrived unchanged.

    ``received`` maps a field to the column that holds it as it arrived; the other fields arrived
    as they are. Returns one row per input row: the id, ``leaf``, the part's ``subroot``, the
    ``root``, ``proof_sha256`` (the digest of all siblings from the leaf up to the root),
    ``folded_root`` (what the received row folds up to) and ``verified`` (equal to ``root``).

    A null part is a part of its own and comes first. Null ids come first in their part; rows with
    equal ids are ordered by their leaves, and each has its own proof. No rows give an empty
    result.
    """
    arrived = [F.col((received or {}).get(name, name)) for name in fields]
    # Parts sort by their bytes; the prefix keeps a null part apart from an empty one.
    part = F.coalesce(F.concat(F.lit("="), F.col(part_col).cast("string")), F.lit(""))
    leaves = stage_table(
        documents.select(
            F.col(id_col).alias("id"),
            part.alias("part"),
            leaf_digest([F.col(name) for name in fields]).alias("digest"),
            leaf_digest(arrived).alias("arrived"),
        ),
        "leaves",
    )
    numbered = global_row_number(leaves, ["id", "digest"], group_by=["part"], name="row")
    leaves = stage_table(numbered.withColumn("pos", F.col("row") - 1).drop("row"), "numbered-leaves")
    tiers = _tops(leaves)
    subroots = stage_table(
        global_row_number(tiers.pop(), ["part"], name="row").select(
            F.lit("").alias("part"), (F.col("row") - 1).alias("pos"), "digest", F.col("part").alias("of")
        ),
        "subroots",
    )
    tree = _tops(subroots)
    paths = tree.pop().select(
        "part", "pos", F.array().cast(PATH).alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root")
    )
    for nodes in reversed(tree):
        paths = _paths_down(nodes, paths)
    paths = (
        paths.drop("part", "subroot")
        .join(subroots.drop("part"), "pos")
        .select(F.col("of").alias("part"), F.lit(0).cast("long").alias("pos"), "path", F.col("digest").alias("subroot"), "root")
    )
    for nodes in reversed(tiers[1:]):
        paths = _paths_down(nodes, paths)

    def prove(rows: pa.Table, upper: pa.Table) -> pa.Table:
        order, tree = _block_tree(rows, upper["pos"][0].as_py())
        rest = [slot(s["before"].encode(), s["after"].encode()) for s in upper["path"][0].as_py()]
        subroot, root = (upper[name][0].as_py() for name in ("subroot", "root"))
        arrived = rows["arrived"].to_pylist()
        proofs, folded = [], []
        for at, row in enumerate(order.tolist()):
            path = [*tree.path(at), *rest]
            proofs.append(hashlib.sha256(b"".join([s.before + s.after for s in path])).hexdigest())
            folded.append(fold(arrived[row].encode(), path).decode())
        return pa.table(
            {
                "id": rows["id"].take(order),
                "leaf": rows["digest"].take(order),
                "subroot": [subroot] * len(order),
                "root": [root] * len(order),
                "proof_sha256": proofs,
                "folded_root": folded,
            }
        )

    id_type = leaves.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, " + ", ".join(
        f"{name} string" for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root")
    )
    return (
        _with_blocks(leaves, paths)
        .applyInArrow(prove, schema)
        .withColumnRenamed("id", id_col)
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
