"""Cut a corpus into shards of nearly equal size without splitting equal texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqflow.llm.tables import written
from aqflow.llm.text import with_computed

# Equal texts share a bucket; the buckets, in order, are the groups that get cut.
BUCKET_BITS = 16
# Rows of a shard are numbered in this many separate cells.
CELLS = 1024


def shard_starts(sizes: DataFrame, shards: int) -> list[int]:
    """First group of every shard but the first, for the smallest capacity that fits.

    ``sizes`` has one row (group, size) for each group, in group order, and at
    most 2**16 rows.  A binary search finds the smallest capacity for which
    filling the shards one after another needs no more than ``shards`` of them;
    the cuts are those of that filling.  The search runs as one Spark
    expression; only the cuts reach the driver.
    """
    if shards < 2:
        return []
    row = with_computed(sizes.groupBy().agg(
        F.collect_list(F.struct("group", "size")).alias("unsorted"),
        F.sum("size").alias("total"), F.max("size").alias("largest")),
        groups=F.sort_array("unsorted"))

    def fits(capacity):
        start = F.struct(F.lit(1).alias("n"), F.lit(0).cast("long").alias("filled"))
        return F.aggregate("groups", start, lambda have, group: F.when(
            have.filled + group.size > capacity,
            F.struct((have.n + 1).alias("n"), group.size.alias("filled"))).otherwise(
            F.struct(have.n.alias("n"), (have.filled + group.size).alias("filled")))).n <= shards

    def halve(span, _):
        middle = F.floor((span.low + span.high) / 2)
        return F.when(span.low >= span.high, span).when(
            fits(middle), F.struct(span.low.alias("low"), middle.alias("high"))).otherwise(
            F.struct((middle + 1).alias("low"), span.high.alias("high")))

    low = F.greatest("largest", F.ceil(F.col("total") / shards))
    # No filling leaves more than one group's size free in every shard.
    high = low + F.col("largest")
    found = with_computed(row, capacity=F.aggregate(
        F.sequence(F.lit(1), F.lit(64)), F.struct(low.alias("low"), high.alias("high")),
        halve).high)

    nothing = F.struct(F.lit(0).cast("long").alias("filled"),
                       F.array().cast("array<bigint>").alias("starts"))
    cuts = F.aggregate("groups", nothing, lambda have, group: F.when(
        have.filled + group.size > F.col("capacity"),
        F.struct(group.size.alias("filled"),
                 F.concat(have.starts, F.array(group.group)).alias("starts"))).otherwise(
        F.struct((have.filled + group.size).alias("filled"), have.starts.alias("starts"))))
    return found.select(cuts.starts.alias("starts")).first()["starts"] or []


def oversized(sizes: DataFrame, shards: int) -> list[int]:
    """Groups larger than an even share of what the smaller ones leave, largest first.

    At most ``shards - 1`` groups can be that large.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    largest = sizes.orderBy(F.desc("size"), "group").limit(shards - 1).collect()
    found: list[int] = []
    for row in largest:
        if row["size"] * (shards - len(found)) <= total:
            break
        found.append(row["group"])
        total -= row["size"]
    return found


def shard_documents(docs: DataFrame, shards: int = 16, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Give every document a shard and a gapless slot in it.

    A document's size is its UTF-8 bytes plus one; a null text counts as an
    empty one.  Documents are ordered by a hash of their text, so equal texts
    stand together and always share a shard.  The order is cut where
    ``shard_starts`` says; a group of copies too large for an even share gets a
    shard of its own first, so that it doesn't leave other shards empty.

    Adds size, text_crc32, shard and slot, which replace input columns of these
    names.  Repeated rows each get a slot.  An empty table stays empty; with
    fewer groups than shards some shards stay empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = docs.drop("size", "text_crc32", "shard", "slot").withColumns({
        "size": F.octet_length(text).cast("long") + 1,
        "text_crc32": F.crc32(text),
        "__group": F.shiftrightunsigned(F.xxhash64(text), 64 - BUCKET_BITS)})
    sizes = written(sized.groupBy(F.col("__group").alias("group")).agg(
        F.sum("size").alias("size")), "group-sizes")
    alone = oversized(sizes, shards)
    starts = shard_starts(sizes.where(~F.col("group").isin(alone)), shards - len(alone))

    shard = F.lit(len(alone))
    for start in starts:
        shard = shard + (F.col("__group") >= start).cast("int")
    for number, group in enumerate(alone):
        shard = F.when(F.col("__group") == group, number).otherwise(shard)
    placed = sized.withColumns({
        "shard": shard.cast("int"),
        "__cell": F.pmod(F.xxhash64(F.col(id_column), F.lit(1)), F.lit(CELLS))})

    before = Window.partitionBy("shard").orderBy("__cell").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "__cell").count().select(
        "shard", "__cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    in_cell = Window.partitionBy("shard", "__cell").orderBy(id_column, "text_crc32")
    return placed.join(offsets, ["shard", "__cell"]).withColumn(
        "slot", F.col("__before") + F.row_number().over(in_cell) - 1).select(
        *[c for c in sized.columns if c != "__group"], "shard", "slot")
