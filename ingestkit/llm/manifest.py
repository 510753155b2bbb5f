"""A dataset's rows as leaves of a hash tree, with a proof for every row.

Whoever holds a row, its proof and the root can tell whether the row is still as it was when
the tree was made. Rows form one tree for each group, such as a source, and the groups' tops
form the tree above. Every node is labelled with the interval of leaf ranks that it covers.
Its parent is the one of the next level whose interval contains it, found by a join on equal
buckets of ranks; what the parent's interval has beside the node's are the node's siblings.
Only digests move, and no step holds more than one node's children together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestkit.operators.batching import row_numbers
from ingestkit.operators.sequences import join_null_safe

#: Children of a node.
FAN = 16


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 over the fields of a row: ``-`` for null, else byte count, colon and value."""
    def marked(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(marked, fields)), 256)


def _ranked(nodes: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    return row_numbers(nodes, group, order, "low").withColumn("high", F.col("low") + 1)


def _alone(run: str, nodes: str) -> Column:
    """True for the only node left of a group, which is its top and isn't hashed again."""
    return (F.col(run) == 0) & (F.size(nodes) == 1)


def _levels(leaves: DataFrame, group: Sequence[str], carried: Sequence[str] = ()) -> list[DataFrame]:
    """The tree's levels from the leaves' parents up; the last has one node for each group."""
    last = leaves.agg(F.max("low")).first()[0] or 0
    levels, nodes = [], leaves
    while not levels or FAN ** len(levels) <= last:
        inside = F.array_sort(F.collect_list(F.struct("low", "high", "digest", *carried)))
        runs = nodes.groupBy(*group, F.expr(f"low div {FAN ** (len(levels) + 1)}").alias("run")).agg(
            inside.alias("inside"))
        digest = F.when(_alone("run", "inside"), F.col("inside")[0]["digest"]).otherwise(
            F.sha2(F.array_join("inside.digest", ""), 256))
        levels.append(runs.select(
            *group, "run", F.col("inside")[0]["low"].alias("low"),
            F.element_at("inside", -1)["high"].alias("high"), digest.alias("digest"), "inside").checkpoint())
        nodes, carried = levels[-1], ()
    return levels


def _longer(run: str, family: str, low: Column, high: Column) -> Column:
    """The path of a node's parent, with the siblings before and after the node put first."""
    def joined(keep) -> Column:
        return F.array_join(F.transform(F.filter(family, keep), lambda x: x["digest"]), "")

    step = F.struct(joined(lambda x: x["high"] <= low).alias("before"),
                    joined(lambda x: x["low"] >= high).alias("after"))
    return F.when(_alone(run, family), F.col("path")).otherwise(F.concat(F.array(step), F.col("path")))


def _with_paths(levels: list[DataFrame], nodes: DataFrame, group: Sequence[str]) -> DataFrame:
    """Every leaf (``leaf``) with its ``path`` to the root.

    ``nodes`` is the last level with the paths of its nodes, and maybe more to hand down.
    """
    known = [c for c in nodes.columns if c not in levels[-1].columns]
    for level in range(len(levels) - 2, -1, -1):
        parents = nodes.select(*group, F.col("run").alias("bucket"), F.col("inside").alias("family"), *known)
        below = levels[level].withColumn("bucket", F.expr(f"low div {FAN ** (level + 2)}"))
        nodes = join_null_safe(below, parents, [*group, "bucket"]).withColumn(
            "path", _longer("bucket", "family", F.col("low"), F.col("high"))).drop("family", "bucket")
    leaves = nodes.select(*group, "run", "inside", *known, F.explode("inside").alias("leaf"))
    return leaves.withColumn("path", _longer("run", "inside", F.col("leaf.low"), F.col("leaf.high"))).drop(
        "run", "inside")


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, digest, lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


def merkle_manifest(table: DataFrame, fields: Sequence[str], group: str, key: str,
                    copies: Mapping[str, Column] | None = None) -> DataFrame:
    """The place of every row of ``table`` in the hash tree, and whether its copy is intact.

    A row's ``leaf`` is the digest of its ``fields``. Leaves of a ``group`` follow each other
    by ``key``, those without one first and equal ones by digest; every 16 nodes make one of
    the next level until one is left, the ``subroot``. Subroots in the order of their groups,
    null first, make ``root`` likewise. ``path`` has the digests before and after each node
    on the way from the leaf to the root. ``copies`` gives fields as a copy of the row has
    them: ``folded_root`` follows from the copy and the path, and ``verified`` says whether
    it is the root. Repeated rows are leaves of their own; an empty table gives no rows.
    """
    changed = [copies.get(f, F.col(f)) if copies else F.col(f) for f in fields]
    same = F.lit(True)
    for field, copy in zip(fields, changed):
        same = same & F.col(field).eqNullSafe(copy)
    # A copy's digest is only computed and kept where it differs.
    leaves = table.select(F.col(group).alias("group"), F.col(key).alias("key"),
                          row_digest([F.col(f) for f in fields]).alias("digest"),
                          F.when(~same, row_digest(changed)).alias("copy"))
    levels = _levels(_ranked(leaves, ["group"], ["key", "digest"]), ["group"], ["key", "copy"])
    subroots = _levels(_ranked(levels[-1].select("group", "digest"), [], ["group"]), [], ["group"])
    top = subroots[-1].first()
    root = F.lit(top["digest"] if top else None).cast("string")
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    tops = _with_paths(subroots, subroots[-1].withColumn("path", no_steps), []).select(
        F.col("leaf.group").alias("group"), F.col("leaf.digest").alias("subroot"), "path")
    rows = _with_paths(levels, join_null_safe(levels[-1], tops, ["group"]), ["group"])
    found = folded(F.coalesce("leaf.copy", "leaf.digest"), F.col("path"))
    return rows.select(
        F.col("leaf.key").alias(key), F.col("leaf.digest").alias("leaf"), "subroot", root.alias("root"), "path",
        found.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
