"""Mix sources to target weights by entropy balancing.

Every document gets a rate between 0 and ``limit`` copies.  The rates stay as
close as possible, in relative entropy, to taking each document once, while each
source's words add up to its target.  The solution is an exponential tilt,
``rate = limit / (1 + exp(-tilt * size))``, with one tilt per source: the root
of a convex dual problem, found by Newton steps over the counts of document
sizes.  Rates are then rounded into whole copies.

All sums are kept in whole numbers, so that reruns agree whatever order the
rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
UNIT = 1 << 20  # fixed-point scale of a rate
SUM_UNIT = 1 << 12
STEPS = 40
SALTS = 32
FIXES = 5


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words (none for a null text)."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                       .cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: list[float], share: float, limit: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words per source.

    Sources in code-point order (null last) weigh ``weights`` in turn and share
    ``share`` times all words.  A target stops at ``limit`` times its source's
    words and the others take up the rest by weight.  One row per source is
    handled in one task.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    fullest = Window.orderBy("fills_at", "source")
    level = (share * F.sum("source_size").over(everything)
             - (F.sum("most").over(fullest) - F.col("most"))) / (
        F.sum("weight").over(everything) - F.sum("weight").over(fullest) + F.col("weight"))
    shared = (sources.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * limit)
              .withColumn("fills_at", F.col("most") / F.col("weight")).withColumn("level", level))
    # Sources fill up in this order; the first that doesn't sets the level for all that don't.
    common = F.min(F.when(F.col("fills_at") >= F.col("level"), F.struct("fills_at", "source", "level"))).over(everything)
    return shared.select("source", "source_size", F.coalesce(
        F.least(F.col("most"), F.col("weight") * common["level"]), F.col("most")).cast("double").alias("target"))


def _rate(tilt: Column, x: Column, limit: int) -> Column:
    return limit / (1 + F.exp(-tilt * x))


def solve_tilts(sizes: DataFrame, targets: DataFrame, limit: int) -> DataFrame:
    """``source``, ``scale`` and ``tilt`` for which each source's expected words meet its target.

    Each step sums value and slope of every source's dual gradient over the
    distinct document sizes; a Newton step that leaves the known bracket of the
    root is replaced by halving it.
    """
    counts = materialize(sizes.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
                         .withColumnRenamed("source", "of"), "size-counts")
    scales = counts.groupBy("of").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("scale"))
    state = materialize(
        targets.join(scales, F.col("source").eqNullSafe(F.col("of"))).select(
            "source", "target", "scale", F.lit(0.0).alias("tilt"), F.lit(-1e9).alias("low"), F.lit(1e9).alias("high"),
            (F.col("target") >= limit * F.col("source_size")).alias("done"))
        .withColumn("tilt", F.when(F.col("done"), 1e9).otherwise(F.col("tilt"))), "tilts")
    for _ in range(STEPS):
        if not state.filter("not done").take(1):
            break
        x = F.col("size") / F.col("scale")
        rate = _rate(F.col("tilt"), x, limit)
        whole = lambda value: F.sum(F.round(value * F.col("n") * SUM_UNIT).cast("long")) / SUM_UNIT
        sums = (counts.join(F.broadcast(state.filter("not done")), F.col("source").eqNullSafe(F.col("of")))
                .groupBy("source").agg(whole(F.col("size") * rate).alias("value"),
                                       whole(F.col("size") * x * rate * (1 - rate / limit)).alias("slope"))
                .withColumnRenamed("source", "of"))
        gap = F.col("value") - F.col("target")
        low, high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")), F.when(gap >= 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - gap / F.greatest("slope", F.lit(1e-9))
        wide = F.when(F.col("high") > 1e8, F.greatest(F.col("low") * 2, F.lit(1.0))).when(
            F.col("low") < -1e8, F.least(F.col("high") * 2, F.lit(-1.0))).otherwise((F.col("low") + F.col("high")) / 2)
        state = materialize(
            state.join(sums, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("low", low).withColumn("high", high).withColumn("next", newton)
            .select("source", "target", "scale",
                    F.when(F.col("done") | (F.abs(gap) <= 1e-6 * F.col("target")), F.col("tilt"))
                    .when((F.col("next") > F.col("low")) & (F.col("next") < F.col("high"))
                          & (F.abs(F.col("next") - F.col("tilt")) < 8), F.col("next")).otherwise(wide).alias("tilt"),
                    "low", "high", (F.col("done") | (F.abs(gap) <= 1e-6 * F.col("target"))).alias("done")), "tilts")
    return state.select("source", "scale", "tilt")


def _round_rates(rated: DataFrame) -> DataFrame:
    """Whole ``copies`` from fixed-point ``rate``: the running sum of rates, rounded, goes up by that many.

    Rows run from long to short documents within a source, so what rounding adds
    it soon takes back.  The running sum is built from cells, slices of one size
    band, so that no task holds a whole source.
    """
    cell = ["source", "band", "salt"]
    cells = rated.groupBy(*cell).agg(F.sum("rate").alias("total"))
    before = Window.partitionBy("source").orderBy(F.desc("band"), "salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(F.struct(*cell).alias("cell"),
                          (F.coalesce(F.sum("total").over(before), F.lit(0)) + UNIT // 2).alias("start"))
    inside = Window.partitionBy(*cell).orderBy(F.desc("size"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("start") + F.col("running")
    return (rated.withColumn("running", F.sum("rate").over(inside))
            .join(starts, F.struct(*cell) == F.col("cell"))
            .withColumn("copies", F.floor(upto / UNIT) - F.floor((upto - F.col("rate")) / UNIT))
            .select("doc_id", "source", "size", "copies"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, limit: int = 2) -> DataFrame:
    """How many ``copies`` of each document a mix takes, with the source's words and target.

    Columns: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``copies`` (0 to ``limit``), one row per row of ``docs``.  Documents without
    words are never taken; null is a source of its own.  After rounding, a few
    passes each change one document per source by one copy, the longest that
    still fits the gap to the target, which matters for sources of few documents.
    """
    sizes = materialize(document_sizes(docs), "document-sizes")
    targets = materialize(source_targets(sizes, weights, share, limit), "source-targets")
    tilts = solve_tilts(sizes, targets, limit).withColumnRenamed("source", "of")
    rate = F.when(F.col("size") > 0, _rate(F.col("tilt"), F.col("size") / F.col("scale"), limit)).otherwise(0.0)
    rated = sizes.join(tilts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "source", "size", F.coalesce(F.round(rate * UNIT).cast("long"), F.lit(0)).alias("rate"),
        F.floor(F.log2(F.col("size") + 1.0) * 4).alias("band"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
    taken = materialize(_round_rates(rated), "copies")

    goals = targets.withColumnRenamed("source", "of")
    for _ in range(FIXES):
        gaps = (taken.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("words"))
                .join(goals, F.col("source").eqNullSafe(F.col("of")))
                .select("of", (F.col("target") - F.col("words")).alias("gap")))
        room = F.when(F.col("gap") > 0, F.col("copies") < limit).otherwise(F.col("copies") > 0)
        picked = (taken.join(F.broadcast(gaps), F.col("source").eqNullSafe(F.col("of")))
                  .filter(room & F.col("size").between(1, F.abs("gap")))
                  .groupBy("source").agg(F.max(F.struct("size", "doc_id")).alias("best"), F.first("gap").alias("gap"))
                  .select(F.col("source").alias("of"), F.col("best.doc_id").alias("fix_id"),
                          F.signum("gap").cast("long").alias("change")))
        here = F.col("source").eqNullSafe(F.col("of")) & (F.col("doc_id") == F.col("fix_id"))
        fixed = taken.join(F.broadcast(picked), here, "left").select(
            "doc_id", "source", "size", (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies"))
        taken = materialize(fixed.withColumn("copies", F.greatest(F.least("copies", F.lit(limit)), F.lit(0))), "copies")
    return taken.join(goals, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", "copies")
