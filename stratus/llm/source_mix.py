"""Mix sources to target weights by repeating and sampling whole documents.

Every source gets a target in words. A document first gets the whole copies
that its source's target allows all its documents; the rest of the target is
filled by Pareto order sampling: documents are ranked by their random odds
divided by their odds of inclusion, and the first ones each get one more copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.session import stored

#: Ranks are cut into this many ranges, so that only one range of a source has to be put in order.
RANGES = 4096

WORD = "[^\\\\x20\\\\x09-\\\\x0D]+"


def _measured(docs: DataFrame, importance: Column | None, seed: int, *more: Column) -> DataFrame:
    """Columns source, size, draw (uniform, fixed by doc_id and text), importance and ``more`` per document."""
    weight = F.lit(1.0) if importance is None else F.coalesce(importance.cast("double"), F.lit(1.0))
    return docs.select(
        "source",
        F.expr(f"coalesce(regexp_count(text, '{WORD}'), 0)").cast("long").alias("size"),
        F.expr(f"(shiftrightunsigned(xxhash64({seed}L, doc_id, text), 12) + 0.5) / 4503599627370496").alias("draw"),
        F.greatest(weight, F.lit(1e-9)).alias("importance"), *more)


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: float) -> DataFrame:
    """``sizes`` (one row per source with source_size) with ``target``, the words that the mix takes from it.

    Sources in code-point order, null last, have the given weights in turn and
    share the words of all sources by weight. A target stops at ``max_repeats``
    times its source, and what it leaves is shared by weight among the others
    until none is above: all that stay below then have the same target per
    weight, found from running sums over the sources in the order in which
    they reach their limit.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    sources = sizes.withColumn("weight", cycle[(F.row_number().over(in_order) - 1) % len(weights)]).withColumn(
        "cap", F.col("source_size") * float(max_repeats))
    by_limit = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = sources.withColumn("level", level).withColumn("rank", F.row_number().over(by_limit))
    below = F.when(F.col("cap") / F.col("weight") > F.col("level"), F.struct("rank", "level"))
    return levels.withColumn("common", F.min(below).over(everything)["level"]).select(
        "source", "source_size", "importance_size",
        F.when(F.col("common").isNull(), F.col("cap")).otherwise(
            F.least("cap", F.col("weight") * F.col("common"))).alias("target"))


def _with_copies(measured: DataFrame, plan: DataFrame, max_repeats: float) -> DataFrame:
    """``measured`` with its source's row of ``plan``, the certain copies, and the rank for one more."""
    joined = measured.alias("m").join(plan.alias("p"), F.expr("m.source <=> p.source"), "left").drop(
        F.col("p.source"))
    wanted = F.least(F.lit(float(max_repeats)), F.when(F.col("source_size") > 0, F.col("importance")
                     * F.col("target") / F.col("importance_size")).otherwise(F.lit(0.0)))
    odds = F.expr("(wanted - certain) / (1 - (wanted - certain))")
    rank = F.expr("draw / (1 - draw)") / odds
    return joined.withColumn("wanted", wanted).withColumn("certain", F.floor("wanted")).withColumn(
        "rank", F.when(F.col("wanted") > F.col("certain"), rank / (1 + rank))).withColumn(
        "range", F.floor(F.col("rank") * RANGES))


def plan_mix(docs: DataFrame, weights: list[float] = (5, 2, 1), max_repeats: float = 3,
             importance: Column | None = None, seed: int = 17) -> DataFrame:
    """One row per source: its size, target, and which ranks get one more copy: those up to ``cut``, and ``last``.

    The rank is found in two steps, so that no task sees a whole source: words
    are summed by range of ranks, and only the documents of the range in which
    the target is reached are put in order. Documents of equal rank, which are
    repeated rows, get the extra copy together or not at all.
    """
    measured = stored(_measured(docs, importance, seed), "mix-sizes")
    sizes = measured.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("importance")).alias("importance_size"))
    targets = stored(source_targets(sizes, list(weights), max_repeats), "mix-targets")
    ranked = _with_copies(measured, targets, max_repeats)
    ranges = ranked.groupBy("source", "range").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("certain")).alias("certain_words"),
        F.first("target").alias("target"))
    running = Window.partitionBy("source").orderBy(F.col("range").asc_nulls_first())
    left = F.col("target") - F.sum("certain_words").over(Window.partitionBy("source"))
    filled = ranges.withColumn("left", left).withColumn("until", F.sum(
        F.when(F.col("range").isNotNull(), F.col("words")).otherwise(0)).over(running))
    reached = stored(filled.where("range IS NOT NULL AND until >= left AND until - words < left").select(
        "source", F.col("range").alias("at"), (F.col("left") - F.col("until") + F.col("words")).alias("room")),
        "mix-ranges")
    edge = ranked.alias("r").join(reached.alias("e"), F.expr("r.source <=> e.source AND r.range = e.at")).select(
        "r.source", "size", "rank", "room")
    up_to = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    same = Window.partitionBy("source", "rank")
    last = edge.withColumn("until", F.sum("size").over(up_to)).withColumn("own", F.sum("size").over(same)).where(
        "until - own / 2 <= room").groupBy("source").agg(F.max("rank").alias("last_rank"))
    cuts = reached.alias("e").join(last.alias("l"), F.expr("e.source <=> l.source"), "left").select(
        "e.source", F.coalesce("last_rank", F.col("at") / RANGES - 1e-12).alias("cut"))
    full = filled.groupBy("source").agg((F.max("left") > 0).alias("open"))
    plan = stored(targets.alias("t").join(cuts.alias("c"), F.expr("t.source <=> c.source"), "left").join(
        full.alias("f"), F.expr("t.source <=> f.source"), "left").select(
        "t.source", "source_size", "importance_size", "target",
        F.coalesce("cut", F.when(F.col("open"), F.lit(1.0)).otherwise(F.lit(-1.0))).alias("cut")), "mix-cuts")
    return stored(_with_last(_with_copies(measured, plan, max_repeats), plan), "mix-plan")


def _with_last(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with ``last``: the rank of the document beyond the cut that fills best what is still missing.

    The next document in order can be far longer than the words that its source
    lacks. In a small source that would leave a large part of the target open.
    """
    copies = F.col("certain") + F.coalesce(F.col("rank") <= F.col("cut"), F.lit(False)).cast("long")
    missing = ranked.groupBy("source").agg((F.max("target") - F.sum(F.col("size") * copies)).alias("missing"))
    off = F.abs(F.col("size") - F.col("missing"))
    last = ranked.alias("r").join(missing.alias("x"), F.expr("r.source <=> x.source")).where(
        (F.col("rank") > F.col("cut")) & (off < F.col("missing"))).groupBy("r.source").agg(
        F.min_by("rank", F.struct(off, "rank")).alias("last"))
    return plan.alias("p").join(last.alias("l"), F.expr("p.source <=> l.source"), "left").select("p.*", "last")


def mix_sources(docs: DataFrame, weights: list[float] = (5, 2, 1), max_repeats: float = 3,
                importance: Column | None = None, seed: int = 17) -> DataFrame:
    """(document, size, source_size, target, copies) for each row of ``docs``.

    ``document`` is a struct of the row's own columns, ``copies`` how often the
    mix takes it: never more than ``max_repeats`` rounded down, and per source
    so that its words come within half a document of its target. ``importance``
    favours documents within their source; without it all have equal odds.
    Reruns agree, because the draw depends only on doc_id, text and ``seed``.
    Null and empty texts have size 0, and rows without a source form one.
    """
    plan = plan_mix(docs, weights, max_repeats, importance, seed)
    own = _measured(docs, importance, seed, F.struct(*docs.columns).alias("document"))
    return _with_copies(own, plan, max_repeats).select(
        "document", "size", "source_size", "target",
        (F.col("certain") + F.coalesce((F.col("rank") <= F.col("cut")) | (F.col("rank") == F.col("last")),
                                       F.lit(False)).cast("long")).alias("copies"))


def repeat_documents(docs: DataFrame, weights: list[float] = (5, 2, 1), max_repeats: float = 3) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its number of copies, with its own columns."""
    mixed = mix_sources(docs, weights, max_repeats)
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.expr("sequence(1L, copies)"))).select(
        *(F.col(f"document.{c}") for c in docs.columns))
