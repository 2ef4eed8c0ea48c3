"""Mix sources to target weights, repeating no source beyond a cap.

Capped water-filling decides how many words each source gives; each source
then gives whole repetitions of all its documents plus a seeded fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pricewell.llm.tables import materialize, packed, word_count

SEED = 17
MAX_EPOCHS = 2.0


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, rank``: words of each document and its seeded
    place in the order in which a source's documents are drawn."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       _rank().alias("rank"))


def _rank():
    """Seeded hash of the id, from 0 to 2^62 - 1; a null id has a place too."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.col("doc_id")), 2)


def fill(sources: DataFrame, budget: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Share ``budget`` words among ``source, source_size, weight`` rows.

    A source whose share by weight exceeds ``max_epochs`` times its size is
    clamped to that, and the excess is shared again by weight, until none is
    above.  Adds ``target``.  If the budget exceeds what all sources may
    give, each gives its most.  Only the two sums of a round reach the
    driver, so any number of sources will do.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        used, weight, count = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(~full, F.col("weight")).otherwise(0.0)),
            F.count(F.when(full, 1))).first()
        if not weight or count == clamped:
            return sources.withColumn("target", F.when(full, cap).otherwise(F.col("weight") * F.lit(level)))
        level, clamped = max(level, (budget - used) / weight), count


def plan_mix(sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """How often each source is repeated.

    ``sizes`` comes from ``document_sizes``; ``weights`` has ``source,
    weight`` for each source, null being one of them.  The mix holds
    ``share`` times all words.  Returns ``source, source_size, target, whole,
    cut``: every document is taken ``whole`` times, and once more if its rank
    is below ``cut``.  The cut is where the running size of the documents in
    rank order comes nearest to the missing words, so a source misses its
    target by at most half a document.

    Running sizes are found in two steps, over bins of ranks and then within
    the one bin that holds the cut, so no task sees all of a source.
    """
    per_bin = materialize(
        sizes.groupBy("source", F.shiftright("rank", 62 - 12).alias("bin")).agg(F.sum("size").alias("size")), "bins")
    totals = per_bin.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = materialize(
        totals.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source"), "sources")
    budget = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = materialize(
        fill(weighted, budget, max_epochs).withColumn("whole", F.floor(ratio))
        .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size")), "targets")

    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    running = per_bin.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    last = (running.join(plan.select(F.col("source").alias("_source"), "missing"),
                         F.col("source").eqNullSafe(F.col("_source")))
            .where("missing > 0 and before < missing")
            .groupBy(F.col("_source")).agg(F.max("bin").alias("_bin"), F.max("before").alias("before"),
                                           F.max("missing").alias("missing")))
    inside = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    edge = (sizes.withColumn("bin", F.shiftright("rank", 62 - 12))
            .join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bin") == F.col("_bin")))
            .withColumn("upto", F.col("before") + F.sum("size").over(inside)))
    taken = F.col("upto") - F.col("size") / 2 < F.col("missing")
    cuts = edge.groupBy("_source").agg(
        F.coalesce(F.max(F.when(taken, F.col("rank") + 1)), F.min("rank")).alias("cut"))
    return (plan.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", "source_size", "target", "whole", F.coalesce("cut", F.lit(0)).alias("cut")))


def repetitions(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``times``, how often the mix takes each row, and the plan's columns
    to rows with ``source`` and ``rank``.  A plan row is joined to each of its
    source's rows; Spark may split a source that holds much of the table."""
    right = plan.withColumnRenamed("source", "_plan_source")
    extra = (F.col("rank") < F.col("cut")).cast("long")
    return (rows.join(right, F.col("source").eqNullSafe(F.col("_plan_source")))
            .withColumn("times", F.col("whole") + extra).drop("_plan_source", "whole", "cut"))


def mix(docs: DataFrame, weights: DataFrame, share: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as the mix takes them.

    Null texts have no words; null sources are one source.  Rows that repeat
    an id are drawn together.  Columns are those of ``docs``.
    """
    plan = materialize(plan_mix(materialize(document_sizes(docs), "sizes"), weights, share, max_epochs), "plan")
    rows = packed(docs, F.col("source").alias("own"), _rank().alias("rank"))
    times = F.col("whole") + (F.col("rank") < F.col("cut")).cast("long")
    return (rows.join(plan.select("source", "whole", "cut"), F.col("own").eqNullSafe(F.col("source")))
            .select("row", F.explode(F.array_repeat(F.lit(1), times.cast("int")))).select("row.*"))
