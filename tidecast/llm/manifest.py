"""A Merkle manifest of a table: one digest for every row, every group and the whole table.

Rows are numbered within their group, and runs of ``FAN_OUT`` digests are hashed
level by level until one is left.  ``LEVELS`` levels are climbed at once by tasks
that hold at most ``FAN_OUT ** LEVELS`` digests.  On the way back down, a parent
keeps copies of its hash state before each of its children, so a changed row is
folded into the root by hashing its own digest and its right siblings only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.session import ship_package

FAN_OUT = 8
LEVELS = 4
DIGEST = 64  # hexadecimal digits
NODES = "tree string, place long, size long, digest string"
PATHS = "tree string, place long, before array<string>, after array<string>, subroot string"
PROOFS = "key long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the number of UTF-8 bytes, ``:`` and the value as text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)) for text in texts]).cast("binary"), 256)


def _levels(digests: list[str], size: int) -> list[str]:
    """The digests of one task joined to one text for each level, up to the level above which another task goes on."""
    found = ["".join(digests)]
    while size > 1 and len(found) <= LEVELS:
        below, width = found[-1], FAN_OUT * DIGEST
        found.append("".join(hashlib.sha256(below[at : at + width].encode()).hexdigest() for at in range(0, len(below), width)))
        size = -(-size // FAN_OUT)
    return found


def _climbed(nodes: DataFrame) -> DataFrame:
    """The nodes ``LEVELS`` levels above ``nodes``, or the last one of a tree that ends before."""

    def top(key: tuple, found: pa.Table) -> pa.Table:
        found = found.sort_by("place")
        size = found["size"][0].as_py()
        digest = _levels(found["digest"].to_pylist(), size)[-1]
        above = -(-size // FAN_OUT**LEVELS)
        return pa.table({"tree": [found["tree"][0].as_py()], "place": [key[1].as_py()], "size": [above], "digest": [digest]})

    return nodes.groupBy("tree", F.expr(f"place div {FAN_OUT**LEVELS}").alias("_run")).applyInArrow(top, NODES)


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _numbered(rows: DataFrame, folder: str, *order: str) -> DataFrame:
    """``rows`` with ``place`` from 0 within each ``tree`` and the tree's ``size``.

    Spark deals the rows out by ranges, so a tree of any size spreads over many
    tasks; only one number for each tree and task is brought together.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = _stored(ordered.withColumn("_row", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_row", 33)), folder)
    counts = ordered.groupBy("tree", "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_task")) - F.col("_rows")
    counts = counts.select("tree", "_task", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size"))
    return ordered.join(counts, ["tree", "_task"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_task", "_shift")


def _rounds(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """``nodes`` and the stored nodes above them, until every tree has one."""
    found, most = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        found.append(_stored(_climbed(found[-1].select("tree", "place", "size", "digest")), f"{folder}-{len(found)}"))
        most = -(-most // FAN_OUT**LEVELS)
    return found


def build(docs: DataFrame, folder: str, fields: Sequence[str], group: str, key: str, received: Mapping[str, str] | None = None) -> DataFrame:
    """Write the manifest of ``docs`` to the new ``folder``; returns ``proofs`` of all rows.

    ``fields`` are hashed in the given order.  Rows are ordered by ``key`` (an
    integer) within each value of ``group``, a null first; rows that share both are
    ordered by their digest, so repeated rows stay separate leaves.  ``received`` names,
    for fields of which a second copy is to be checked, the column that holds it.
    An empty table has no rows and no root.
    """
    ship_package()
    copy = dict(received or {})
    rows = docs.select(
        # A null group sorts before all others and differs from an empty one.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).cast("long").alias("key"),
        row_digest([F.col(name) for name in fields]).alias("digest"),
        row_digest([F.col(copy.get(name, name)) for name in fields]).alias("received"),
    )
    leaves = _numbered(_stored(rows, f"{folder}/digests"), f"{folder}/leaves", "key", "digest", "received")
    rounds = _rounds(leaves, f"{folder}/group-nodes")
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups = _numbered(subroots, f"{folder}/groups", "group")
    tops = _rounds(groups, f"{folder}/nodes")
    none = F.array().cast("array<string>")
    paths = tops[-1].select("tree", "place", none.alias("before"), none.alias("after"), F.lit("").alias("subroot"))
    for nodes in reversed(tops[:-1]):
        paths = _paths(nodes.select("tree", "place", "size", "digest"), paths)
    root = tops[-1].select("digest").first()
    paths = groups.join(paths.drop("tree", "subroot"), "place").select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after", F.col("digest").alias("subroot"))
    for nodes in reversed(rounds[1:-1]):
        paths = _paths(nodes, paths)
    return _proofs(leaves, _stored(paths.withColumn("root", F.lit(root and root.digest)), f"{folder}/paths"))


def _siblings(levels: list[str], place: int) -> list[tuple[str, str]]:
    """The texts of the left and right siblings of a node of the lowest level and of its ancestors below the highest."""
    found = []
    for level in levels[:-1]:
        run, at = place // FAN_OUT * FAN_OUT * DIGEST, place * DIGEST
        found.append((level[run:at], level[at + DIGEST : run + FAN_OUT * DIGEST]))
        place //= FAN_OUT
    return found


def _paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The siblings of each node and of its ancestors up to the root, from the paths of the nodes ``LEVELS`` levels above."""

    def down(own: pa.Table, path: pa.Table) -> pa.Table:
        own, path = own.sort_by("place"), path.to_pylist()[0]
        levels = _levels(own["digest"].to_pylist(), own["size"][0].as_py())
        both = [_siblings(levels, i) for i in range(len(own))]
        return pa.table([
            own["tree"], own["place"], pa.array([[left for left, _ in one] + path["before"] for one in both], pa.list_(pa.string())),
            pa.array([[right for _, right in one] + path["after"] for one in both], pa.list_(pa.string())), pa.array([path["subroot"]] * len(own), pa.string()),
        ], ["tree", "place", "before", "after", "subroot"])

    return _with_run(nodes).cogroup(above.groupBy("tree", "place")).applyInArrow(down, PATHS)


def _with_run(nodes: DataFrame):
    return nodes.withColumn("_run", F.expr(f"place div {FAN_OUT**LEVELS}")).groupBy("tree", "_run")


def states_before(children: str) -> list:
    """Copies of the parent's hash state before each of its children, whose digests are joined in ``children``."""
    state, found = hashlib.sha256(), []
    for at in range(0, len(children), DIGEST):
        found.append(state.copy())
        state.update(children[at : at + DIGEST].encode())
    return found


def _proofs(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """The proof of every leaf, and the root that its received copy folds to."""

    def prove(own: pa.Table, path: pa.Table) -> pa.Table:
        own, path = own.sort_by("place"), path.to_pylist()[0]
        levels, width = _levels(own["digest"].to_pylist(), own["size"][0].as_py()), FAN_OUT * DIGEST
        kept = [[states_before(level[at : at + width]) for at in range(0, len(level), width)] for level in levels[:-1]]
        higher = [(hashlib.sha256(before.encode()), after) for before, after in zip(path["before"], path["after"], strict=True)]
        rest = "".join(before + after for before, after in zip(path["before"], path["after"], strict=True)).encode()
        proofs, folded = [], []
        for i, digest in enumerate(own["received"].to_pylist()):
            siblings, proof, place = _siblings(levels, i), hashlib.sha256(), i
            for states, (left, right) in zip(kept, siblings, strict=True):
                proof.update((left + right).encode())
                state = states[place // FAN_OUT][place % FAN_OUT].copy()
                state.update((digest + right).encode())
                digest, place = state.hexdigest(), place // FAN_OUT
            for before, after in higher:
                state = before.copy()
                state.update((digest + after).encode())
                digest = state.hexdigest()
            proof.update(rest)
            proofs.append(proof.hexdigest())
            folded.append(digest)
        n, root = len(own), path["root"]
        return pa.table([
            own["key"], own["digest"], pa.array([path["subroot"]] * n), pa.array([root] * n), pa.array(proofs), pa.array(folded), pa.array([one == root for one in folded]),
        ], ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return _with_run(leaves).cogroup(above.groupBy("tree", "place")).applyInArrow(prove, PROOFS)
