"""A manifest of a dataset as a Merkle tree: one digest for all rows, and a proof for each.

Rows are the leaves of one tree per group, and the groups' top nodes are the
leaves of a last tree, whose top is the root of the dataset.  Every node is
labelled with the interval of leaf ranks that it covers, so no pointers are
kept: a node's ancestor is the one whose interval contains the node's, and what
remains of a parent's interval without the node's own are its siblings.  Both
are found by joins on the ancestor's aligned bucket of ranks, in which no key
has more than ``FANOUT`` rows, however large a group is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import rank_in_groups
from .storage import stored

# Children of a node, a power of two, and the bits of a rank that it takes up.
FANOUT = 16
_BITS = FANOUT.bit_length() - 1

_STEP = "struct<before: string, after: string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of values, each as its length in UTF-8 bytes, a colon and its text; a null value is a dash."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _bucket(level: int) -> Column:
    """Number of the interval of a node at ``level`` that covers this node."""
    return F.shiftright("lo", _BITS * level)


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees by level, from leaves with columns tree, lo, size and digest.

    A node covers the leaf ranks from lo up to, but not including, hi, and keeps its children's
    intervals and digests.  A tree ends at the level where one node is left.
    """
    levels = [leaves.withColumn("hi", F.col("lo") + 1)]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while FANOUT ** (len(levels) - 1) < largest:
        level = len(levels)
        children = F.array_sort(F.collect_list(F.struct("lo", "hi", "digest")))
        levels.append(stored(
            levels[-1].where(F.col("size") > FANOUT ** (level - 1))
            .groupBy("tree", "size", _bucket(level).alias("bucket")).agg(children.alias("children"))
            .select("tree", "size", F.element_at("children", 1)["lo"].alias("lo"),
                    F.element_at("children", -1)["hi"].alias("hi"),
                    F.sha2(_joined(F.transform("children", lambda c: c["digest"])), 256).alias("digest"), "children")))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The top node of every tree: (tree, digest)."""
    tops = [nodes.where((F.col("lo") == 0) & (F.col("hi") == F.col("size"))
                        & (F.col("size") <= FANOUT ** level)).select("tree", "digest")
            for level, nodes in enumerate(levels)]
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    return found


def _attach_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with top, their tree's digest, and path, the siblings on the way up.

    ``above`` has these (tree, top, path) for the trees' top nodes.  Every node takes its path from the
    parent that contains it, from the highest level down.
    """
    above = above.withColumnRenamed("tree", "_tree")
    parents = None
    for level in reversed(range(len(levels))):
        nodes = levels[level]
        columns = [*nodes.columns, "top", "path"]
        found = nodes.where(F.col("size") <= FANOUT ** level).join(
            above, F.col("tree").eqNullSafe(F.col("_tree"))).select(*columns)
        if parents is not None:
            outer = parents.select(F.col("tree").alias("_tree"), _bucket(level + 1).alias("_bucket"),
                                   F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), F.col("children").alias("_run"),
                                   "top", F.col("path").alias("_path"))
            inside = nodes.where(F.col("size") > FANOUT ** level).join(
                outer, F.col("tree").eqNullSafe(F.col("_tree")) & (_bucket(level + 1) == F.col("_bucket"))
                & (F.col("_lo") <= F.col("lo")) & (F.col("hi") <= F.col("_hi")))

            def rest(part) -> Column:
                return _joined(F.transform(F.filter("_run", part), lambda c: c["digest"]))

            step = F.struct(rest(lambda c: c["hi"] <= F.col("lo")).alias("before"),
                            rest(lambda c: c["lo"] >= F.col("hi")).alias("after"))
            found = found.unionByName(
                inside.withColumn("path", F.concat(F.array(step), "_path")).select(*columns))
        parents = found if level == 0 else stored(found)
    return parents


@dataclass
class Manifest:
    """``root`` is the digest of the whole dataset, None if it is empty.

    ``proofs`` has the given rows with subroot, the digest of the row's group, and path: for each level
    from the row up to the root, the digests before and after it among its siblings.
    """

    root: str | None
    proofs: DataFrame


def build_manifest(rows: DataFrame, group: str, order: str, digest: str) -> Manifest:
    """The manifest of ``rows``, whose column ``digest`` identifies a row's content.

    Leaves stand in ascending ``order`` within their ``group``, and groups in ascending order, null
    first; rows with equal ``order`` stand by their digest, so repeated rows do no harm.  Other columns
    pass through, and columns named subroot or path are replaced.
    """
    kept = F.struct(*[c for c in rows.columns if c not in ("subroot", "path")]).alias("row")
    leaves = stored(rank_in_groups(
        rows.select(F.col(group).cast("string").alias("tree"), F.col(order).alias("place"),
                    F.col(digest).alias("digest"), kept), "tree", ["place", "digest"], "lo", "size").drop("place"))
    trees = _levels(leaves)
    tops = _tops(trees)
    last = _levels(stored(rank_in_groups(
        tops.select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest"), "tree", ["name"], "lo", "size")))
    top = _tops(last).first()
    root = top.digest if top else None
    start = leaves.sparkSession.range(1).select(
        F.lit(0).alias("tree"), F.lit(root).alias("top"), F.array().cast(f"array<{_STEP}>").alias("path"))
    groups = _attach_paths(last, start).select(F.col("name").alias("tree"), F.col("digest").alias("top"), "path")
    return Manifest(root, _attach_paths(trees, groups).select("row.*", F.col("top").alias("subroot"), "path"))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests of a path, from the leaf up and from left to right."""
    return F.sha2(_joined(F.transform(path, lambda s: F.concat(s["before"], s["after"]))), 256)


def folded_root(digest: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path; another than the manifest's if the row was changed."""
    return F.aggregate(path, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
