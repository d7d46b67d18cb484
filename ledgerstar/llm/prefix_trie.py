"""A trie of conversations that share their first turns, with totals per subtree.

Many conversations are continuations of the same opening.  The trie has a node for every
distinct sequence of first turns and tells how many tokens a cache of shared prefixes
would save below each.

* Turns are hashed where they are read; no text is shuffled.  A node's id combines the
  hashes of its turns and their places by exclusive or (two lanes of 64 bits), so a
  parent's id follows from its child's and equal prefixes meet by id.
* Subtree totals are rolled up in bands of ``HEIGHT`` depths.  A node hands its values
  only to its ancestors in its own band.  The nodes at the tops of bands form a smaller
  trie, which is rolled up in the same way; their completed totals then go to the
  ancestors in the band above.  No value is copied more than ``HEIGHT`` times a level,
  and the levels grow with the logarithm of the longest conversation.
* No conversation, node or opening is gathered in one task, however common or long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from ledgerstar.session import stored


#: Depths in a band.
HEIGHT = 32
#: Conversation numbers (as powers of two) whose ends are joined into one text at a time.
ENDS_BITS = 8
NODE = ["depth", "a", "b"]


def hashed_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, a, b, size`` per turn: two hashes of role and text and the text's
    code points.  A null role or text counts as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.select(
        "conv_id",
        "turn",
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"),
        F.char_length(text).alias("size"),
    )


def with_depths(turns: DataFrame) -> DataFrame:
    """Hashed turns with ``depth`` (from 1) in the order of ``turn``, nulls first; ties go
    by hash, so equal conversations stay equal.

    A conversation is cut into ranges of turns where it is long; the ranges before add
    their counts, at most one row for each range.
    """
    order = ["turn", "a", "b"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = turns.repartitionByRange(parts, "conv_id", *order).withColumn("part", F.spark_partition_id())
    ranged = stored(ranged, "turns_by_range")
    counts = ranged.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = counts.withColumn("before", F.sum("n").over(earlier)).where("before > 0").drop("n")
    here = F.row_number().over(Window.partitionBy("part", "conv_id").orderBy(*order))
    numbered = ranged.withColumn("here", here).join(F.broadcast(carried), ["conv_id", "part"], "left")
    depth = (F.col("here") + F.coalesce("before", F.lit(0))).cast("int")
    return numbered.select("conv_id", depth.alias("depth"), "a", "b", "size")


def _combined(turns: DataFrame, deepest: int, kept: tuple[str, ...] = ()) -> DataFrame:
    """``conv_id, depth, a, b``: the exclusive or of ``a`` and ``b`` over all depths up to
    this one, by bands and then over the bands before; and the columns ``kept``."""
    banded = turns.withColumn("band", F.call_function("div", F.col("depth") - 1, F.lit(HEIGHT)).cast("int"))
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth")
    within = banded.select("conv_id", "band", "depth", *[F.bit_xor(c).over(so_far).alias(c) for c in ("a", "b")], *kept)
    if deepest <= HEIGHT:
        return within.drop("band")
    totals = banded.groupBy("conv_id", (F.col("band") + 1).alias("depth")).agg(*[F.bit_xor(c).alias(c) for c in ("a", "b")])
    before = _combined(totals, -(-deepest // HEIGHT)).select(
        "conv_id", F.col("depth").alias("band"), F.col("a").alias("before_a"), F.col("b").alias("before_b")
    )
    whole = {c: F.col(c).bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))) for c in ("a", "b")}
    return within.join(before, ["conv_id", "band"], "left").select(
        "conv_id", "depth", *[v.alias(c) for c, v in whole.items()], *kept
    )


def _to_ancestors(givers: DataFrame, paths: DataFrame) -> DataFrame:
    """The givers' values summed at the nodes of ``band`` on their conversation's path,
    themselves included: at most ``HEIGHT`` for each giver."""
    reached = givers.join(paths.select("conv_id", "band", *NODE), ["conv_id", "band"]).where("depth <= from_depth")
    return reached.groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _rolled_up(paths: DataFrame, nodes: DataFrame, deepest: int) -> DataFrame:
    """``depth, a, b, n_leaves, saved_tokens`` summed over every node's subtree.

    ``paths``: the nodes of every conversation; ``nodes``: each node once, with the
    conversation that stands for it and its own values.
    """
    band = F.call_function("div", F.col("depth"), F.lit(HEIGHT)).cast("int").alias("band")
    placed = paths.select("conv_id", band, *NODE)
    own = nodes.select("conv_id", band, F.col("depth").alias("from_depth"), "n_leaves", "saved_tokens")
    local = _to_ancestors(own, placed)
    if deepest < HEIGHT:
        return local
    local = stored(local, "band_totals")
    top = F.col("depth") % HEIGHT == 0
    up = F.call_function("div", F.col("depth"), F.lit(HEIGHT)).cast("int").alias("depth")
    heads = nodes.select("conv_id", *NODE).where(top).join(local, NODE)
    heads = stored(heads.select("conv_id", up, "a", "b", "n_leaves", "saved_tokens"), "band_heads")
    complete = _rolled_up(paths.where(top).select("conv_id", up, "a", "b"), heads, deepest // HEIGHT)
    below = heads.select("conv_id", *NODE).join(complete, NODE).where("depth > 0")
    givers = below.select(
        "conv_id",
        (F.col("depth") - 1).alias("band"),
        (F.col("depth") * HEIGHT - 1).alias("from_depth"),
        "n_leaves",
        "saved_tokens",
    )
    both = local.unionByName(_to_ancestors(givers, placed))
    return both.groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _end_digests(ends: DataFrame) -> DataFrame:
    """``depth, a, b, ends_sha256`` of the nodes at which conversations end: the SHA-256
    of their numbers, ascending and joined by commas.

    Tasks join short ranges of numbers; a node's ranges then pass through its digest one
    after the other, without being held together.
    """
    ranges = ends.groupBy(*NODE, F.shiftright("conv_id", ENDS_BITS).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *found, ids in zip(*[batch.column(i).to_pylist() for i in (0, 1, 2, 4)], strict=True):
                if found == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = found, hashlib.sha256(ids.encode())
            yield as_batch(done)
        yield as_batch([] if node is None else [(*node, digest.hexdigest())])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
        types = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[*NODE, "ends_sha256"])

    together = ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range")
    return together.mapInArrow(run, "depth int, a long, b long, ends_sha256 string")


def trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of hashed turns with gapless depths.

    ``conversations`` lists every ``conv_id`` once, also those without turns.  Returns per
    node: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null at the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` and ``saved_tokens`` (summed over
    the subtree: members but one, times the code points of the last text), ``ends_sha256``
    (see ``_end_digests``).  No conversations give no nodes.
    """
    deepest = turns.agg(F.max("depth")).first()[0] or 0
    last_a, last_b = F.xxhash64("depth", "a", "b"), F.xxhash64("b", "depth", "a")
    keyed = turns.select("conv_id", "depth", last_a.alias("a"), last_b.alias("b"), last_a.alias("last_a"), last_b.alias("last_b"), "size")
    none = [F.lit(0).cast("long").alias(c) for c in ("a", "b", "last_a", "last_b")]
    root = conversations.select("conv_id", F.lit(0).alias("depth"), *none, F.lit(0).alias("size"))
    paths = stored(_combined(keyed, deepest, ("last_a", "last_b", "size")).unionByName(root), "trie_paths")

    members = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("last_a", "last_b", "size")],
    )
    parent = {c: F.col(c).bitwiseXOR(F.col(f"last_{c}")).alias(f"parent_{c}") for c in ("a", "b")}
    members = stored(members.select("conv_id", *NODE, "n_convs", "size", *parent.values()), "trie_nodes")

    above = (F.col("depth") - 1).alias("depth")
    children = members.where("depth > 0").groupBy(above, F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
    nodes = members.join(children.agg(F.count("*").alias("n_children")), NODE, "left").select(
        *members.columns, F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children")
    )
    nodes = stored(nodes, "trie_nodes")
    own = nodes.select(
        "conv_id",
        *NODE,
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    ends = paths.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("end")).select("conv_id", "end.*")
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id")
    )
    found = (
        nodes.join(parents, ["depth", "parent_a", "parent_b"], "left")
        .join(_rolled_up(paths, own, deepest), NODE)
        .join(_end_digests(ends), NODE, "left")
    )
    return found.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of a table ``conv_id, turn, role, text`` (see ``trie``).

    Rows without ``conv_id`` are left out; rows that repeat are turns of their own.  Other
    columns are not read, so their names can't clash.
    """
    known = conversations.where("conv_id IS NOT NULL")
    return trie(with_depths(hashed_turns(known)), known.select("conv_id").distinct())
