"""Mix document sources to target weights by hash thresholds.

Every document has a fixed hash.  Per source, sizes are summed by hash bucket;
the budget falls into one boundary bucket, and only that bucket is summed again
at a finer grain.  The result is one hash threshold per source, so selecting
documents is a filter: nothing is sorted, reruns agree, and a smaller budget
always picks a subset of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.common import stored, table, with_running_total, word_count

#: Sources in name order weigh these in turn.
WEIGHTS = (5, 2, 1)
#: All targets together, as a share of all words, and the most one source may repeat.
SHARE = 1.5
MAX_EPOCHS = 2

_BITS = 12
_LEVELS = 3


def _point(*columns: Column | str) -> Column:
    """The document's place in its source: 36 hash bits of its content."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _BITS * _LEVELS)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: ``source_size`` and ``target`` words.

    Targets share the total by weight; what a source cannot take beyond
    ``MAX_EPOCHS`` times its size is shared again among the others.  A NULL
    source comes last.  The loop moves one row of sums per pass.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").isNull().asc(), F.col("source").asc()]
    ranked = with_running_total(totals, order, F.lit(1), "_rank")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("_rank") % len(WEIGHTS) + 1).cast("int"))
    ranked = stored(ranked.withColumn("_weight", weight).drop("_rank"), "source-weights")
    cap = F.col("source_size") * MAX_EPOCHS
    budget = (ranked.agg(F.sum("source_size").alias("n")).first().n or 0) * SHARE
    level = 0.0
    while True:
        full = cap <= F.col("_weight") * level
        taken, open_weight = ranked.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("_weight")))).first()
        raised = (budget - (taken or 0)) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    target = F.least(cap.cast("double"), F.col("_weight") * F.lit(level))
    return ranked.select("source", "source_size", target.alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole ``epochs`` and the ``threshold`` below which documents come once more.

    ``sizes`` holds source, size and point.  The last boundary bucket goes in
    when that brings the sum nearer to the target.
    """
    epochs = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    cuts = targets.withColumn("epochs", epochs)
    cuts = cuts.withColumn("_left", F.col("target") - F.col("epochs") * F.col("source_size"))
    cuts = stored(cuts.withColumn("threshold", F.lit(0).cast("long")), "mix-cuts")
    for level in range(_LEVELS):
        rest = _BITS * (_LEVELS - 1 - level)
        bucket = F.shiftright(F.col("point"), rest)
        c, s = cuts.alias("c"), sizes.withColumn("_bucket", bucket).alias("s")
        inside = F.col("c.source").eqNullSafe(F.col("s.source"))
        if level:
            inside &= F.shiftright(F.col("s._bucket"), _BITS) == F.col("c.threshold")
        sums = s.join(c, inside).groupBy("c.source", "s._bucket").agg(F.sum("s.size").alias("_size"))
        upto = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
        sums = sums.withColumn("_sum", F.sum("_size").over(upto)).alias("h")
        boundary = (
            cuts.alias("c")
            .join(sums, F.col("c.source").eqNullSafe(F.col("h.source")) & (F.col("h._sum") > F.col("c._left")))
            .groupBy("c.source")
            .agg(F.min_by(F.struct("h._bucket", "h._size", "h._sum"), "h._bucket").alias("b"))
            .alias("b")
        )
        # Without a boundary the whole range is taken: the threshold lies behind its last bucket.
        behind = F.shiftleft(F.col("c.threshold") + 1, _BITS)
        cut = F.coalesce(F.col("b.b._bucket"), behind)
        left = F.coalesce(F.col("c._left") - F.col("b.b._sum") + F.col("b.b._size"), F.lit(0.0))
        if not rest:
            cut += F.when(2 * left >= F.col("b.b._size"), 1).otherwise(0)
        cuts = stored(
            cuts.alias("c")
            .join(boundary, F.col("c.source").eqNullSafe(F.col("b.source")), "left")
            .select("c.source", "source_size", "target", "epochs", left.alias("_left"), cut.cast("long").alias("threshold")),
            "mix-cuts",
        )
    return cuts.drop("_left")


def with_copies(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """Join ``epochs`` and thresholds to rows holding source and point; adds ``copies``."""
    cuts = cuts.withColumnRenamed("source", "_source")
    more = F.when(F.col("point") < F.col("threshold"), 1).otherwise(0)
    return (
        docs.join(cuts, docs["source"].eqNullSafe(cuts["_source"]))
        .withColumn("copies", (F.col("epochs") + more).cast("int"))
        .drop("_source", "epochs", "threshold")
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words and hash point of each row (a stored table)."""
    return stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _point("doc_id", "text").alias("point")),
        "mix-sizes",
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row as often as the mix takes it, with its own columns.

    Equal rows share one decision; documents of a source without words stay once.
    """
    sizes = document_sizes(docs)
    cuts = thresholds(sizes, source_targets(sizes))
    # The caller's columns travel in one struct, so none can clash with a helper's.
    rows = docs.select(F.struct("*").alias("doc"), "source", _point("doc_id", "text").alias("point"))
    mixed = with_copies(rows, cuts)
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from every row of ``documents``, with its source's size and target."""
    sizes = document_sizes(table(spark, folder, "documents"))
    cuts = thresholds(sizes, source_targets(sizes))
    return with_copies(sizes, cuts).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
