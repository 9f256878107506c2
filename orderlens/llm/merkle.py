"""A dataset manifest as a Merkle tree, and proofs that documents are as they were.

Each document is a leaf: the SHA-256 of its fields. The leaves of a language, by id, form a
tree in which ``WIDTH`` nodes have their digest as parent; the languages' trees form one
more. Its root names the whole data set, and a document's siblings on the way to the root
prove that it belongs there.

The tree is persistent. A document that has changed makes a new version of it, which copies
only the leaf's ancestors and shares all other nodes. Trees are cut into aligned blocks of a
few levels, each small enough for one task however large its language is. First the blocks'
roots are computed, level of blocks by level of blocks, until a tree has a single one. Then
each document's block is taken up again, together with the siblings above it: the copies of a
version begin inside the block and go on above it, next to each other document's.

Digests are lower-case hexadecimal text. A null field counts as ``-``, every other as the
number of its UTF-8 bytes, a colon and its value. Null languages and ids come first. Rows
that repeat an id are ordered by their digests; identical rows are leaves of their own. An
empty table has no tree and no rows.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import stored

#: Nodes with a common parent, and levels of a block (then of 4,096 leaves).
WIDTH, LEVELS = 8, 4

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Siblings of a node at each level from it to the root, those to its left and to its right, end to end.
PATH = "array<struct<left:string,right:string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each with its length, so that no two records are written alike."""
    texts = [field.cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def parent(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class Siblings(NamedTuple):
    left: str
    right: str


class Block:
    """A tree over a few nodes; ``versions`` of it share all nodes but the ancestors of one leaf."""

    def __init__(self, digests: list[str], height: int | None) -> None:
        """``height`` levels above the leaves; None: as many as it takes until one node is left."""
        self.levels = [digests]
        while (len(self.levels[-1]) > 1) if height is None else (len(self.levels) <= height):
            below = self.levels[-1]
            self.levels.append([parent(below[i:i + WIDTH]) for i in range(0, len(below), WIDTH)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def siblings(self, place: int) -> list[Siblings]:
        """The other nodes of each run on the way from a leaf to the root."""
        out = []
        for level in self.levels[:-1]:
            first = place - place % WIDTH
            out.append(Siblings("".join(level[first:place]), "".join(level[place + 1:first + WIDTH])))
            place //= WIDTH
        return out


def copied_ancestors(digest: str, siblings: list[Siblings]) -> list[str]:
    """The new nodes of a version in which a leaf has this digest, up to the root; all others are shared."""
    copies = [digest]
    for left, right in siblings:
        copies.append(parent([left, copies[-1], right]))
    return copies


def placed(spark: SparkSession, nodes: DataFrame, tree: str, *order: str) -> DataFrame:
    """``nodes`` with each one's ``place`` in its tree, from 0, and the tree's ``size``.

    Rows are sorted in ranges; a range's part of a tree begins where the ranges before it
    end. So no task holds a whole tree.
    """
    ordered = stored(spark, nodes.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                     .withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("row", 33)
    parts = ordered.groupBy(tree, part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    trees = Window.partitionBy(tree)
    before = trees.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(spark, parts.select(tree, "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                                       F.sum("n").over(trees).alias("size")), "manifest-parts")
    return (ordered.withColumn("part", part).join(parts, [tree, "part"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / WIDTH ** levels))


def _block(rows: pd.DataFrame, levels: int) -> Block:
    """The tree over one block's rows, ordered by place. Only a tree of several blocks has blocks of full height."""
    return Block(rows["digest"].tolist(), levels if rows["size"].iloc[0] > WIDTH ** levels else None)


def _siblings(path: list) -> list[Siblings]:
    return [Siblings(level["left"], level["right"]) for level in path]


def paths_to_root(spark: SparkSession, nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(tree, place, path, root) of each node, from (tree, place, size, digest)."""
    above = _paths_above(spark, nodes, levels)

    def whole_paths(rows: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        block, rest = _block(rows, levels), _siblings(upper["path"].iloc[0])
        paths = [[level._asdict() for level in block.siblings(i) + rest] for i in range(len(rows))]
        return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "path": paths, "root": upper["root"].iloc[0]})

    return (_in_blocks(nodes, levels).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
            .applyInPandas(whole_paths, f"tree string, place long, path {PATH}, root string"))


def _paths_above(spark: SparkSession, nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, block, path, root): the siblings of each block's root on the way to its tree's root."""
    def top(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "block": rows["block"].iloc[:1], "size": rows["size"].iloc[:1],
                             "digest": [_block(rows.sort_values("place"), levels).root]})

    tops = stored(spark, _in_blocks(nodes, levels).groupBy("tree", "block")
                  .applyInPandas(top, "tree string, block long, size long, digest string"), "manifest-blocks")
    whole = tops.filter(F.col("size") <= WIDTH ** levels).select(
        "tree", "block", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    parts = tops.filter(F.col("size") > WIDTH ** levels).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / WIDTH ** levels).alias("size"), "digest")
    if parts.isEmpty():
        return whole
    return whole.unionByName(paths_to_root(spark, parts, levels).withColumnRenamed("place", "block"))


def proofs(spark: SparkSession, leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, copied, verified) of each leaf.

    ``leaves`` has doc_id, lang, leaf, and ``found``, the digest of the document as it is now
    (null if it hasn't changed). ``proof_sha256`` is the digest of all siblings on the way to
    the root, ``folded_root`` the root of the version with the document as found, and
    ``copied`` the number of nodes that this version doesn't share with the first. A task
    works on blocks of ``levels`` levels; the results are the same for any number.
    """
    # A name for each tree that is never null and sorts like the language.
    named = leaves.select("doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
                          F.col("leaf").alias("digest"), "found")
    nodes = placed(spark, stored(spark, named, "manifest-leaves"), "tree", "doc_id", "digest")
    above = stored(spark, _paths_above(spark, nodes, levels), "manifest-paths")
    trees = above.filter("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("lang"), F.col("root").alias("digest"))
    trees = stored(spark, placed(spark, trees, "tree", "lang"), "manifest-trees")
    tops = (trees.join(paths_to_root(spark, trees.drop("lang"), levels), ["tree", "place"])
            .select(F.col("lang").alias("tree"), F.col("path").alias("top"), F.col("root").alias("whole")))
    above = above.join(tops, "tree").select("tree", "block", F.concat("path", "top").alias("path"),
                                            F.col("root").alias("subroot"), F.col("whole").alias("root"))

    def prove(rows: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        block, rest = _block(rows, levels), _siblings(upper["path"].iloc[0])
        root = upper["root"].iloc[0]
        shared = "".join(left + right for left, right in rest)
        out = []
        for place, (doc_id, leaf, found) in enumerate(zip(rows["doc_id"], rows["digest"], rows["found"])):
            inside = block.siblings(place)
            proof = parent([left + right for left, right in inside] + [shared])
            changed = found is not None and found != leaf
            copies = copied_ancestors(found if changed else leaf, inside + rest)
            out.append((doc_id, leaf, upper["subroot"].iloc[0], root, proof, copies[-1],
                        len(copies) if changed else 0, copies[-1] == root))
        return pd.DataFrame(out, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "copied",
                                          "verified"])

    return (_in_blocks(nodes, levels).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
            .applyInPandas(prove, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                                  "folded_root string, copied int, verified boolean"))


def verified_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``proofs`` of documents whose text may have changed: ``text`` is in the manifest, ``found_text`` is there now."""
    leaf, found = (record_digest(*[F.col(name) for name in (*FIELDS[:-1], text)]) for text in ("text", "found_text"))
    return proofs(spark, docs.select("doc_id", "lang", leaf.alias("leaf"),
                                     F.when(~F.col("text").eqNullSafe(F.col("found_text")), found).alias("found")))
