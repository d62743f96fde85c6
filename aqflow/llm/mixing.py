"""Mix sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqflow.llm.text import unit_hash, words

# Weights of the sources in name order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
# Words the mix takes, as a multiple of the corpus.
MIX_SHARE = 1.5
# A source is repeated at most this often.
MAX_EPOCHS = 2
# The sampling keys of a source are summed in this many ranges first.
RANGES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   share: float = MIX_SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: (source, source_size) -> adds target.

    The total is split by weight.  A source whose part exceeds ``max_epochs``
    times its size stops there, and the others share the excess by weight.  With
    sources sorted by size over weight, the ones that stop are a prefix, so one
    running sum finds the common level ``part = weight * level`` of the rest.
    The table has one row per source and is small beside the corpus.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pick = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumns({
        "weight": F.get(pick, (F.row_number().over(by_name) - 1) % len(weights)),
        "limit": F.col("source_size") * float(max_epochs),
        "budget": F.sum("source_size").over(everything) * share})
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum("limit").over(
        fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", (F.col("budget") - stopped) / open_weight)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                           F.col("level"))).over(everything)
    part = F.col("weight") * reached
    return levels.select("source", "source_size", F.least(
        F.coalesce(part, F.col("limit")), F.col("limit")).alias("target"))


def word_count(text: Column) -> Column:
    """Size of a document for the mix; 0 for a null text."""
    return F.size(words(text)).cast("long")


def mix_sources(docs: DataFrame, quality: Column | None = None, size: Column | None = None, seed: int = 17,
                id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", **target_options) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, copies, taken.

    Every source first contributes its complete epochs; the rest of its target
    is drawn by Efraimidis-Spirakis sampling.  Each document gets an exponential
    key divided by its quality weight, and documents are taken in key order
    until their running size reaches the budget.  The running sum is taken in
    two steps, over ranges of the key and then inside a range, so no task holds
    a whole source.  Keys depend on the seed and doc_id only, so reruns agree.

    ``quality`` is a positive weight per row (one if null or absent).  ``size`` is
    the ``word_count`` of the text if the caller has counted it already.  A null
    text has size 0 and is never counted; a null source is a source of its own.
    Repeated rows have the same key: each is a row of its own with its own copies.
    """
    size = word_count(F.col(text_column)) if size is None else size
    quality = F.lit(1.0) if quality is None else F.coalesce(quality.cast("double"), F.lit(1.0))
    drawn = 1 - F.pow(unit_hash(F.col(id_column), seed=seed), 1 / quality)
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        size.alias("size"), drawn.alias("key"))
    rows = rows.withColumn("range", F.floor(F.col("key") * RANGES).cast("int"))

    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("in_range"))
    sizes = ranges.groupBy("source").agg(F.sum("in_range").alias("source_size"))
    targets = source_targets(sizes, **target_options).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(
            F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("int"))
    running = Window.partitionBy("source").orderBy("range")
    budgets = ranges.withColumn(
        "before", F.sum("in_range").over(running) - F.col("in_range")).alias("r").join(
        targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        "r.source", "range", "before", "source_size", "target", "epochs",
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("budget"))

    in_range = Window.partitionBy("d.source", "d.range").orderBy("key", "doc_id").rowsBetween(
        Window.unboundedPreceding, 0)
    ahead = F.col("before") + F.sum("size").over(in_range) - F.col("size")
    # The document that crosses the budget is taken if that ends nearer to it.
    taken = (F.col("size") > 0) & (ahead + F.col("size") / 2 <= F.col("budget"))
    same = F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.range") == F.col("b.range"))
    return rows.alias("d").join(budgets.alias("b"), same).select(
        "doc_id", "size", "source_size", "target",
        (F.col("epochs") + taken.cast("int")).alias("copies")).withColumn(
        "taken", F.col("copies") * F.col("size"))
