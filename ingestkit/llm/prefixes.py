"""The tree of beginnings that conversations share, to train on each beginning once.

Turns are hashed and cut into blocks of a fixed number. Conversations are first grouped by
the blocks that they have had so far. Where all conversations of a group go on with the same
block, its turns are nodes with the group's counts; only blocks in which they diverge are
looked at turn by turn. Hashes of beginnings are running sums, so no conversation, however
long, has to be read in order. Totals over subtrees are sums over the conversations that
reach a node: each node counts for one of them, so no round for each level is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.operators.batching import row_numbers
from ingestkit.session import shared_dir

#: Turns in a block, and blocks over which sums run in one piece.
BLOCK, PART = 8, 4096
#: Ids that are joined to one text before they are hashed.
IDS = 1 << 16
#: Into so many shares the children of one node are split to meet it.
SHARES = 64

_NODE = ["depth", "a", "b"]
_END = "depth long, a long, b long, chars long, conv_id long, n_convs long, ends_sha256 string"


def digest_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, two hashes of role and text, and the text's length, for every row.

    A null role or text is empty. Rows without a conversation are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("said"), F.xxhash64(F.lit(1), text, role).alias("also"),
        F.length(text).cast("long").alias("n_chars"))


def _blocks(turns: DataFrame) -> DataFrame:
    """Blocks of turns, each with the hashes and the length of all that comes before it."""
    ranked = row_numbers(turns, ["conv_id"], ["turn", "said", "also"], "at").select(
        "conv_id", "at", F.xxhash64("at", "said", "also").alias("a"), F.xxhash64("also", "said", "at").alias("b"),
        "n_chars")
    sums = {"a": F.bit_xor("a"), "b": F.bit_xor("b"), "n_chars": F.sum("n_chars")}
    blocks = ranked.groupBy("conv_id", F.expr(f"at div {BLOCK}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "a", "b", "n_chars"))).alias("turns"),
        *(total.alias(c) for c, total in sums.items())).withColumn("part", F.expr(f"block div {PART}"))
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    parts = blocks.groupBy("conv_id", "part").agg(*(total.alias(c) for c, total in sums.items()))
    parts = parts.select("conv_id", "part", *(
        total.over(earlier(["conv_id"], "part")).alias(f"far_{c}") for c, total in sums.items())).where("part > 0")
    near = blocks.select("*", *(
        total.over(earlier(["conv_id", "part"], "block")).alias(f"near_{c}") for c, total in sums.items()))
    none = F.lit(0).cast("long")
    both = {c: (F.coalesce(f"near_{c}", none), F.coalesce(f"far_{c}", none)) for c in sums}
    return near.join(parts, ["conv_id", "part"], "left").select(
        "conv_id", "part", "block", "turns", "a", "b", "n_chars",
        both["a"][0].bitwiseXOR(both["a"][1]).alias("before_a"),
        both["b"][0].bitwiseXOR(both["b"][1]).alias("before_b"),
        (both["n_chars"][0] + both["n_chars"][1]).alias("before"))


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all conversations that are equal; their ids arrive together, in order."""
    names = [c.split()[0] for c in _END.split(", ")]
    now, ids = None, None
    for batch in batches:
        for *end, _, text, first, n in zip(*(c.to_pylist() for c in batch.columns)):
            if now and now[:4] == end:
                ids.update(b",")
                now[5] += n
            else:
                if now:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, [*now, ids.hexdigest()]))])
                now, ids = [*end, first, n], hashlib.sha256()
            ids.update(text.encode())
    if now:
        yield pa.RecordBatch.from_pylist([dict(zip(names, [*now, ids.hexdigest()]))])


def _endings(ends: DataFrame) -> DataFrame:
    """Equal conversations as one: the smallest id, their number, and the digest of their ids."""
    key = [*_NODE, "chars"]
    texts = ends.groupBy(*key, F.expr(f"conv_id div {IDS}").alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        F.min("conv_id").alias("first"), F.count("*").alias("n"))
    return texts.repartition(*_NODE).sortWithinPartitions(*key, "range", "first").mapInArrow(_hashed_ids, _END)


def _with(blocks: DataFrame, conversations: DataFrame) -> DataFrame:
    """Blocks with the columns of their conversations, which meet a long one part by part."""
    parts = F.expr(f"explode(sequence(0L, (depth - 1) div {BLOCK * PART}))").alias("part")
    known = conversations.where("depth > 0").select("*", parts).drop("depth")
    return blocks.join(known, ["conv_id", "part"])


def _nodes(blocks: DataFrame, measures: Mapping[str, Callable[[str], Column]]) -> DataFrame:
    """Nodes of depth 1 and more, with ``measures`` over the conversations that reach them."""
    gathered = [gather(c).alias(c) for c, gather in measures.items()]
    group = ["block", "before_a", "before_b"]
    ways = blocks.groupBy(*group, "a", "b", "before", "turns").agg(*gathered)
    alone = ways.groupBy(*group).agg(F.count("*").alias("n"), F.min("a").alias("a"), F.min("b").alias("b"))
    ways = ways.join(alone.where("n = 1"), [*group, "a", "b"], "left")
    none = F.lit(0).cast("long")

    def node(turn: Column, i: Column) -> Column:
        had = lambda n: F.slice("turns", 1, n)
        a = F.aggregate(had(i + 1), F.col("before_a"), lambda x, t: x.bitwiseXOR(t["a"]))
        b = F.aggregate(had(i + 1), F.col("before_b"), lambda x, t: x.bitwiseXOR(t["b"]))
        return F.struct(
            (turn["at"] + 1).alias("depth"), a.alias("a"), b.alias("b"), a.bitwiseXOR(turn["a"]).alias("parent_a"),
            b.bitwiseXOR(turn["b"]).alias("parent_b"),
            (F.col("before") + F.aggregate(had(i), none, lambda x, t: x + t["n_chars"])).alias("before"))

    nodes = ways.select("n", *measures, F.explode(F.transform("turns", node)).alias("node")).select(
        "n", "node.*", *measures)
    columns = [c for c in nodes.columns if c not in ("n", *measures)]
    return nodes.where("n = 1").drop("n").union(nodes.where("n is null").groupBy(*columns).agg(*gathered))


def _with_families(nodes: DataFrame) -> DataFrame:
    """Nodes with their number of children and their parent's ``conv_id``.

    The children of one node are dealt into shares, so that any number of them may meet it.
    """
    nodes = nodes.withColumn("share", F.pmod("a", F.lit(SHARES)))
    shares = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), "share").count()
    families = shares.groupBy(*_NODE).agg(F.sum("count").alias("n_children"), F.collect_list("share").alias("shares"))
    parents = nodes.select(*_NODE, "conv_id").join(families, _NODE).select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
        F.col("conv_id").alias("parent_conv_id"), F.explode("shares").alias("share"))
    return nodes.join(families.drop("shares"), _NODE, "left").join(
        parents, ["depth", "parent_a", "parent_b", "share"], "left").fillna(0, ["n_children"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``.

    ``turns`` comes from ``digest_turns``; ``conversations`` may add ids without turns. Turns
    follow each other by ``turn``, null first, and equal ones by their hashes; a repeated row
    is a turn of its own. A node is known by its ``depth`` in turns and its smallest
    ``conv_id``; the root, of depth 0, belongs to all. ``n_convs`` conversations begin with
    it. ``n_leaves`` counts the nodes without children below it, or itself.
    ``saved_chars`` is what its subtree spares: the length of each node's last text, once for
    every conversation but one. ``ends_sha256`` is the digest of the ids, in order and joined
    by commas, of conversations that end there. Without conversations there is no node.
    """
    shared_dir(turns.sparkSession)
    blocks = _blocks(turns).checkpoint()
    ends = blocks.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("depth"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"),
        F.sum("n_chars").alias("chars"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select("conv_id").distinct()
        ends = ends.join(ids, "conv_id", "full").fillna(0, [*_NODE, "chars"])
    endings = _endings(ends).checkpoint()

    # The smallest conversation of each node, which the node counts for.
    reached = {"n_convs": F.sum, "conv_id": F.min}
    top = {"depth": 0, "a": 0, "b": 0, "parent_a": None, "parent_b": None, "before": 0}
    root = lambda table, measures: table.agg(*(gather(c).alias(c) for c, gather in measures.items())).select(
        *(F.lit(v).cast("long").alias(c) for c, v in top.items()), *measures)
    nodes = _nodes(_with(blocks, endings.select("conv_id", "depth", "n_convs")), reached).union(
        root(endings, reached).where("n_convs > 0"))
    nodes = nodes.join(endings.select(*_NODE, F.col("n_convs").alias("n_ended"), "ends_sha256"), _NODE, "left").checkpoint()

    # A conversation's nodes follow each other down to its end: it adds their texts and maybe a leaf.
    own = nodes.groupBy("conv_id").agg(
        F.min("before").alias("start"), F.max((F.col("n_ended") == F.col("n_convs")).cast("long")).alias("leaf"))
    none = F.lit(0).cast("long")
    adds = endings.join(own, "conv_id", "left").withColumn(
        "fresh", F.coalesce(F.col("chars") - F.col("start"), none)).select(
        "conv_id", "depth", (F.col("n_convs") * F.col("chars")).alias("total"), "fresh",
        F.coalesce("leaf", none).alias("n_leaves"), F.struct("conv_id", "fresh", "chars").alias("first"))
    added = {"total": F.sum, "fresh": F.sum, "n_leaves": F.sum, "first": F.min}
    sums = _nodes(_with(blocks, adds), added).union(root(adds, added)).select(*_NODE, *added)
    distinct = F.col("fresh") - F.col("first.fresh") + F.col("first.chars") - F.col("before")
    nodes = nodes.join(sums, _NODE).withColumn(
        "saved_chars", F.col("total") - F.col("n_convs") * F.col("before") - distinct).select(
        *_NODE, "parent_a", "parent_b", "conv_id", "n_convs", "n_leaves", "saved_chars",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")).checkpoint()
    return _with_families(nodes).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256")
