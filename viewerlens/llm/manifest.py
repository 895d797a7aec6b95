"""A Merkle manifest: one root digest that vouches for every row of a table, and a proof for each row.

Rows are leaves of one tree for each group; the groups' roots are leaves of a tree above them. Every
node is the digest of up to ``arity`` nodes below it. The work is dealt out in superblocks, subtrees of
a fixed height: a first pass reduces each to its top; the tops form far smaller trees, which are treated
alike; on the way back a superblock's nodes meet the nodes outside it that their proofs need. So no task
holds more than a superblock, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from viewerlens.llm.scratch import written

NODES = "tree string, index long, size long, digest string"
OUTER = "tree string, index long, before array<string>, after array<string>, subroot string, root string"
PROOFS = "_key string, leaf string, subroot string, root string, before array<string>, after array<string>, folded_root string"


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(fields: Mapping[str, Column]) -> Column:
    """SHA-256 of the fields one after the other, each ``-`` if null, else its UTF-8 byte count, ``:`` and itself."""
    texts = [field.cast("string") for field in fields.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's ``index`` in its ``tree``, from 0, by ``order``, and the tree's ``size``.

    The rows are dealt out by ranges of tree and order, so a large tree spreads over many tasks; only the
    row counts of the ranges are summed up in one.
    """
    ordered = written(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                      .withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    trees = (ordered.groupBy("tree").agg(F.min("_at").alias("_at"), F.count("*").alias("size")).withColumn("_part", part)
             .join(parts, "_part").select("tree", "size", (F.col("_before") + within).alias("_start")))
    return (ordered.withColumn("_part", part).join(parts, "_part").join(trees, "tree")
            .withColumn("index", F.col("_before") + within - F.col("_start")).drop("_at", "_part", "_before", "_start"))


@dataclass(frozen=True)
class Manifest:
    """Settings of the trees; ``height`` is the number of levels that one superblock spans."""

    arity: int = 3
    height: int = 8

    def levels(self, size: int) -> int:
        """Levels of a superblock's tree above its nodes, where the whole tree has ``size`` of them."""
        count = 0
        while size > 1 and count < self.height:
            size, count = -(-size // self.arity), count + 1
        return count

    def reduced(self, digests: list[str], levels: int) -> list[list[str]]:
        """The nodes of every level, from the given ones to the top."""
        found = [digests]
        for _ in range(levels):
            below = found[-1]
            found.append([digest_of("".join(below[i:i + self.arity])) for i in range(0, len(below), self.arity)])
        return found

    def siblings(self, nodes: list[list[str]], at: int) -> tuple[list[str], list[str]]:
        """What stands before and after node ``at``, and its ancestors, in their runs, level by level."""
        before, after = [], []
        for level in nodes[:-1]:
            start = at - at % self.arity
            before.append("".join(level[start:at]))
            after.append("".join(level[at + 1:start + self.arity]))
            at //= self.arity
        return before, after

    def _by_superblock(self, nodes: DataFrame) -> GroupedData:
        return nodes.groupBy("tree", F.expr(f"index div {self.arity ** self.height}").alias("block"))

    def _with_paths(self, nodes: DataFrame, outer: DataFrame, schema: str, finish: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
        """``finish`` applied to every superblock of ``nodes``, each with its path to the root.

        Nodes and the ``outer`` row of their superblock meet in one task, which reduces the
        superblock and joins what is inside it with what is outside.
        """
        columns = schema.replace(" string", "").replace(" long", "").replace(" array<string>", "").split(", ")

        def joined(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
            rows, beyond = rows.sort_values("index"), outer.iloc[0]
            levels = self.reduced(list(rows["digest"]), self.levels(int(rows["size"].iloc[0])))
            paths = [self.siblings(levels, i) for i in range(len(rows))]
            return finish(rows.assign(before=[before + list(beyond.before) for before, _ in paths],
                                      after=[after + list(beyond.after) for _, after in paths],
                                      subroot=beyond.subroot, root=beyond.root))[columns]

        return self._by_superblock(nodes).cogroup(outer.groupBy("tree", "index")).applyInPandas(joined, schema)

    def _outer(self, nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """For every superblock of ``nodes``, a row of ``OUTER``: what its proofs need beyond it.

        ``above(roots)`` gives the same for the trees' roots.
        """
        width = self.arity ** self.height

        def top(rows: pd.DataFrame) -> pd.DataFrame:
            rows, size = rows.sort_values("index"), int(rows["size"].iloc[0])
            return pd.DataFrame({"tree": rows["tree"].iloc[:1], "index": rows["index"].iloc[:1] // width, "size": -(-size // width),
                                 "digest": self.reduced(list(rows["digest"]), self.levels(size))[-1]})

        tops = written(self._by_superblock(nodes.select("tree", "index", "size", "digest")).applyInPandas(top, NODES), "manifest-tops")
        if tops.where("size > 1").isEmpty():
            return above(tops)
        return written(self._with_paths(tops, self._outer(tops, above), OUTER, lambda rows: rows), "manifest-outer")

    def _above_groups(self, subroots: DataFrame) -> DataFrame:
        """The rows of ``OUTER`` for the groups' roots, from the tree over all groups."""
        groups = written(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"]), "manifest-groups")
        none = F.array().cast("array<string>")
        outer = self._outer(groups, lambda root: root.select("tree", "index", none.alias("before"), none.alias("after"),
                                                             F.col("digest").alias("subroot"), F.col("digest").alias("root")))
        return written(self._with_paths(groups, outer, OUTER, lambda rows: rows.assign(
            tree=rows["group"], index=0, subroot=rows["digest"])), "manifest-outer")

    def proofs(self, rows: DataFrame, received: Mapping[str, Column] | None = None, key: str = "doc_id", group: str = "source",
               fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
        """The manifest of ``rows``, and whether each row as received still matches it.

        Per row: its key, ``leaf``, ``subroot`` (of its group), ``root``, the proof as ``before`` and ``after``
        (the digests left and right of the path to the root, level by level), ``folded_root`` (the root that the
        row as received and the proof give) and ``verified`` (whether it is the root). ``received`` gives columns
        that arrived with other values; all else arrived as it was.

        Leaves stand in ascending order of ``key``, nulls first; rows with one key by their digests, so that
        reruns agree, and repeated rows are leaves of their own. A null group is one of its own, before all
        others. Columns besides ``fields`` don't count. A table without rows has no proofs.
        """
        sent = {name: F.col(name) for name in fields}
        tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
        leaves = written(rows.select(tree.alias("tree"), F.col(key).alias("_key"), leaf_digest(sent).alias("digest"),
                                     leaf_digest(sent | dict(received or {})).alias("received")), "manifest-leaves")
        leaves = written(numbered(leaves, ["_key", "digest", "received"]).withColumn("_key", F.col("_key").cast("string")), "manifest-numbered")

        def folded(rows: pd.DataFrame) -> pd.DataFrame:
            roots = []
            for digest, before, after in zip(rows["received"], rows["before"], rows["after"]):
                for left, right in zip(before, after):
                    digest = digest_of(left + digest + right)
                roots.append(digest)
            return rows.assign(leaf=rows["digest"], folded_root=roots)

        proofs = self._with_paths(leaves, self._outer(leaves, self._above_groups), PROOFS, folded)
        return proofs.select(F.col("_key").cast(rows.schema[key].dataType).alias(key), *proofs.columns[1:],
                             (F.col("folded_root") == F.col("root")).alias("verified"))
