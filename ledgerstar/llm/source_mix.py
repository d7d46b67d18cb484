"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of equal slots.  Slot ``t`` maps the golden-ratio point
``frac((t + 1/2) * phi)`` through the cumulative shares of the sources, so every stretch
of the mix holds the sources close to their shares.  Each source's documents are
shuffled, laid end to end and cut into blocks of as many words as a slot has; the k-th
slot of a source takes its k-th block, starting over when all have been taken.

A source whose target fills few slots would miss it by much.  Such sources have finer
slots of their own, as many as make up the target, laid between the common ones at
golden-ratio points of the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.operators.running import running_totals
from ledgerstar.sources.feeds import bounded_broadcast
from ledgerstar.session import stored

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN_RATIO = 0.6180339887498949
#: A common slot has this share of all words (rounded up to a whole word).
SLOTS = 1 << 17
#: Sources whose targets fill fewer common slots get about so many of their own.
OWN_SLOTS = 1 << 10
#: Equal cells of the unit interval by which points and sources' intervals are joined.
CELLS = 1 << 10


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """One row per source: ``source, number, source_size, total, target``.

    ``sized`` has ``source`` and ``size``.  Sources in code-point order, null last, take
    ``weights`` in turn.  A target stops at ``most_repeats`` times the source's size; what
    lies above is shared by weight among the others, until none is above.
    """
    # all windows here run over one row per source
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    weight_list = F.array(*[F.lit(float(w)) for w in weights])
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source",
        "source_size",
        F.sum("source_size").over(everything).alias("total"),
        (F.row_number().over(by_name) - 1).alias("number"),
        (F.col("source_size") * F.lit(float(most_repeats))).alias("cap"),
    )
    sources = sources.withColumn("weight", F.element_at(weight_list, F.col("number") % len(weights) + 1))
    # As the common level rises, sources reach their caps in order of cap / weight.  At each
    # one: the level that uses up the total if those before it are capped and no other is.
    filling = everything.orderBy(F.col("cap") / F.col("weight"), "number")
    capped = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumns({"rank": F.row_number().over(filling), "level": (F.col("total") - capped) / open_weight})
    holds = F.col("level") * F.col("weight") <= F.col("cap") * (1 + 1e-12)
    level = F.min(F.when(holds, F.struct("rank", "level"))).over(everything)["level"]
    return levels.select(
        "source", "number", "source_size", "total", F.least("cap", level * F.col("weight")).alias("target")
    )


def slot_sizes(sources: DataFrame) -> DataFrame:
    """``source_targets`` with the ``words`` of a source's blocks, whether its slots are its
    ``own``, and the ``length`` of the mix in common slots."""
    common = F.greatest(F.ceil(F.col("total") / SLOTS), F.lit(1))
    shared = F.sum(F.when(~F.col("own"), F.col("target"))).over(Window.partitionBy(F.lit(0)))
    return sources.withColumn("own", F.col("target") < common * OWN_SLOTS).select(
        "*",
        F.when(F.col("own"), F.greatest(F.ceil(F.col("target") / OWN_SLOTS), F.lit(1))).otherwise(common).alias("words"),
        (F.coalesce(shared, F.col("total")) / common).alias("length"),
    )


def slot_schedule(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """``slot, number, block``: the source and the block that each slot of the mix takes.

    ``sources`` comes from ``slot_sizes``.  Once a source's blocks have all been taken
    ``most_repeats`` times its common slots stay empty and are left out.  Own slots have
    the number of the common slot that they follow.
    """
    everything = Window.partitionBy(F.lit(0))
    high = F.sum("target").over(everything.orderBy("number")) / F.sum("target").over(everything)
    sized = sources.where("target > 0").withColumn("blocks", F.ceil(F.col("source_size") / F.col("words")))
    intervals = (
        sized.where("not own")
        .withColumn("high", high)
        .withColumn("low", F.coalesce(F.lag("high").over(everything.orderBy("number")), F.lit(0.0)))
        .withColumn("high", F.when(F.col("number") == F.max("number").over(everything), 1.0).otherwise(F.col("high")))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    )
    point = (F.col("id") + 0.5) * GOLDEN_RATIO
    points = sources.sparkSession.range(SLOTS).select(F.col("id").alias("slot"), (point - F.floor(point)).alias("point"))
    drawn = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(bounded_broadcast(intervals), "cell")
        .where("low <= point and point < high and slot < length")
        .select("slot", "number", "blocks", F.lit(1).alias("turn"))
    )
    ranked = running_totals(drawn, F.col("slot"), "slot", ["turn"], group=["number"])
    turn = F.col("turn_running") - 1
    common = ranked.where(turn < F.col("blocks") * most_repeats).select("slot", "number", (turn % F.col("blocks")).alias("block"))
    # whole rounds through the source, then the blocks that make up the rest of the target
    rounds = F.floor(F.col("target") / F.col("source_size"))
    rest = F.round((F.col("target") - rounds * F.col("source_size")) / F.col("words")).cast("long")
    place = (F.col("id") + 0.5) * GOLDEN_RATIO
    own = (
        sized.where("own")
        .withColumn("slots", rounds * F.col("blocks") + rest)
        .where("slots > 0")
        .withColumn("id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)))
        .select(F.floor((place - F.floor(place)) * F.col("length")).alias("slot"), "number", (F.col("id") % F.col("blocks")).alias("block"))
    )
    return common.unionByName(own)


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3, seed: int = 1) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, source, text``): ``doc_id, size,
    source_size, target, taken``.

    ``size`` counts words, ``target`` is the source's, ``taken`` the words of the document
    that the mix takes, repeats counted.  Null and empty texts have size 0 and give
    nothing; a null source is a source of its own; repeated rows are documents of their
    own.  The order of documents, and so the mix, depends only on ``seed`` and the rows.
    """
    sized = stored(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "document_sizes",
    )
    sources = stored(slot_sizes(source_targets(sized, weights, most_repeats)), "source_targets")
    named = sized.join(bounded_broadcast(sources), sized["source"].eqNullSafe(sources["source"])).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "size", "number", "source_size", "target", "words",
        F.struct(F.xxhash64("doc_id", "size", F.lit(seed)), "doc_id", "size").alias("turn"),
    )
    laid = running_totals(named, F.col("turn"), "turn", ["size"], group=["number"])
    end, words = F.col("size_running"), F.col("words")
    first, last = F.floor((end - F.col("size")) / words), F.floor((end - 1) / words)
    pieces = laid.where("size > 0").select(
        "row", "number", "words", end.alias("end"), (end - F.col("size")).alias("start"), F.explode(F.sequence(first, last)).alias("block")
    )
    uses = slot_schedule(sources, most_repeats).groupBy("number", "block").agg(F.count("*").alias("times"))
    part = F.least("end", (F.col("block") + 1) * F.col("words")) - F.greatest("start", F.col("block") * F.col("words"))
    taken = pieces.join(uses, ["number", "block"]).groupBy("row").agg(F.sum(part * F.col("times")).alias("taken"))
    return laid.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_copies(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3, seed: int = 1) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, to the nearest whole
    number (only one document of a source is cut by the end of the mix).

    Rows equal in doc_id and text are all repeated as often as the most taken of them.
    Texts without words are no part of a mix and go.
    """
    # doc_id may be missing or repeated, so both sides know a row by this hash
    own = F.xxhash64("doc_id", "text")
    mix = mixed_documents(docs.select(own.alias("doc_id"), "source", "text"), weights, most_repeats, seed).where("taken > 0")
    times = mix.groupBy(F.col("doc_id").alias("own")).agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("times"))
    rows = docs.select(F.struct("*").alias("row"), own.alias("own")).join(times.where("times > 0"), "own")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
