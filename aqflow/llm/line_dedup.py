"""Keep one of every group of nearly equal lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqflow.llm import jaccard_join
from aqflow.llm.components import connected_components
from aqflow.llm.tables import written
from aqflow.llm.text import unit_hash, with_computed

# Characters in a shingle; shorter lines are one shingle.
SHINGLE = 10
# Lines are duplicates from this Jaccard similarity of their shingle sets.
SIMILARITY = 0.8
# A band is three of the twelve minima of a signature, and each minimum serves in three
# bands; lines at the threshold agree in some band with a chance of 99.4%.
MINIMA = 12
BANDS = tuple((i, (i + 2) % MINIMA, (i + 5) % MINIMA) for i in range(MINIMA))
# Bands of up to this many lines are compared pair by pair; the lines of larger ones are
# joined exactly through an index of their rarest shingles.
FEW = 5
# Lines sampled for common shingles, and up to which length a list of lines with a
# common shingle is paired directly: lines are short, so a pair costs less than a pivot.
# Both change the running time only.
SAMPLE, DIRECT = 50_000, 512


def constants(count: int, seed: int) -> list[int]:
    """Fixed 64-bit numbers, spread by the golden ratio."""
    unsigned = [(seed + i + 1) * 0x9E3779B97F4A7C15 * (2 * i + 1) % (1 << 64) for i in range(count)]
    return [value - (1 << 64) if value >> 63 else value for value in unsigned]


def shingle_hash(units: Column, at: Column) -> Column:
    """Hash of the shingle that starts at a byte; ``units`` has two bytes for each character."""
    return F.xxhash64(F.substring(units, at, F.lit(2 * SHINGLE)))


def shingle_starts(units: Column) -> Column:
    """First bytes of all shingles."""
    return F.sequence(F.lit(1), F.greatest(
        F.lit(1), F.octet_length(units) - 2 * SHINGLE + 1), F.lit(2))


def shingle_hashes(units: Column) -> Column:
    """Hashes of all shingles."""
    return F.transform(shingle_starts(units), lambda at: shingle_hash(units, at))


def split_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Lines (doc_id, line_no, line_id, line); line_id is null for lines without a word."""
    lines = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.posexplode(
        F.split(F.coalesce(text_column, F.lit("")), "\n")).alias("at", "raw"))
    return lines.select(
        "doc_id", (F.col("at") + 1).alias("line_no"), F.trim("raw").alias("line")).withColumn(
        "line_id", F.when(F.col("line").rlike(r"[^\x20\x09-\x0D]"), F.xxhash64("line")))


def minhash_bands(lines: DataFrame) -> DataFrame:
    """Band keys of every different line: (line_id, bands).

    Reversing the bits of a constant in a hash reorders all hashes, so the
    minimum after each of many constants is a MinHash signature.  The minima
    are gathered while shingles are made; equal lines share one signature.
    """
    units = with_computed(lines.where("line_id is not null").select("line_id", "line"),
                          units=F.encode("line", "UTF-16BE"))
    hashes = units.select("line_id", "units", F.explode(shingle_starts(F.col("units"))).alias("at")
                          ).select("line_id", F.shiftright(shingle_hash(
                              F.col("units"), F.col("at")), 32).cast("int").alias("h"))
    minima = [F.min(F.col("h").bitwiseXOR(F.lit(c >> 32))).alias(f"m{i}")
              for i, c in enumerate(constants(MINIMA, 1))]
    return hashes.groupBy("line_id").agg(*minima).select("line_id", F.array(*[
        F.xxhash64(F.lit(number), *[f"m{i}" for i in band])
        for number, band in enumerate(BANDS)]).alias("bands"))


def shared_bands(lines: DataFrame) -> DataFrame:
    """Lines that share a band with others: (band, line_id, lines)."""
    bands = lines.select("line_id", F.explode("bands").alias("band"))
    # Most bands hold one line and go no further than this count.
    shared = bands.groupBy("band").agg(F.count("*").alias("lines")).where("lines > 1")
    return bands.join(shared, "band")


def band_pairs(members: DataFrame) -> DataFrame:
    """All pairs (a, b) of lines that share a band."""
    return members.alias("x").join(members.alias("y"), "band").where("x.line_id < y.line_id").select(
        F.col("x.line_id").alias("a"), F.col("y.line_id").alias("b")).distinct()


def line_texts(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row (line_id, line) for each of the wanted lines."""
    return lines.join(wanted, "line_id", "left_semi").groupBy("line_id").agg(
        F.first("line").alias("line"))


def similar_pairs(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs whose exact shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()
    texts = written(line_texts(lines, wanted), "line-texts")
    both = pairs.join(texts.select(F.col("line_id").alias("a"), F.col("line").alias("x")), "a").join(
        texts.select(F.col("line_id").alias("b"), F.col("line").alias("y")), "b")
    units = with_computed(both, x_units=F.encode("x", "UTF-16BE"), y_units=F.encode("y", "UTF-16BE"))
    sets = with_computed(units, x_set=shingle_hashes(F.col("x_units")),
                         y_set=shingle_hashes(F.col("y_units")))
    return sets.where(F.size(F.array_intersect("x_set", "y_set")) >= SIMILARITY * F.size(
        F.array_union("x_set", "y_set"))).select("a", "b")


def crowd_links(crowd: DataFrame, lines: DataFrame) -> DataFrame:
    """Edges (a, b) with the components of all similar lines among the given ones.

    A crowded band is often a template filled in many ways.  Its pairs grow with
    the square of the band, so the lines are joined like documents: only those
    that share rare shingles meet, and no similar pair is left out.
    """
    texts = with_computed(line_texts(lines, crowd), units=F.encode("line", "UTF-16BE"))
    grams = written(texts.select(F.col("line_id").alias("doc_id"), shingle_hashes(
        F.col("units")).alias("grams")), "crowd-shingles")
    share = SAMPLE / max(1, grams.count())
    common = jaccard_join.most_frequent(grams.where(unit_hash(F.col("doc_id")) < share))
    whole = round(100 * SIMILARITY)
    sets = written(jaccard_join.build_sets(grams, common, (whole, 100)), "crowd-sets")

    def whole_sets(ids: DataFrame) -> DataFrame:
        return jaccard_join.build_sets(jaccard_join.only(grams, ids), common)

    return jaccard_join.find_links(sets, whole, 100, whole_sets, direct=DIRECT)


def deduplicate_lines(docs: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Which lines to keep: doc_id, line_no, group_id, kept.

    Lines whose character shingles are similar form groups, also through other
    lines, and the first line of a group in (doc_id, line_no) order is kept.
    White space around a line doesn't count.  Lines without a word are kept and
    have no group, as have null texts, which count as one empty line.  Equal
    lines are told by a 64-bit hash.  Repeated rows repeat their lines with the
    same verdict.
    """
    lines = split_lines(docs, id_column, text_column)
    bands = written(minhash_bands(lines), "line-bands")
    members = written(shared_bands(bands), "shared-bands")
    pairs = written(band_pairs(members.where(F.col("lines") <= FEW)), "line-pairs")
    crowd = members.where(F.col("lines") > FEW).select("line_id").distinct()
    roots = connected_components(similar_pairs(pairs, lines).unionByName(crowd_links(crowd, lines)))
    grouped = written(lines.select("doc_id", "line_no", "line_id").join(
        roots, F.col("line_id") == F.col("id"), "left").select(
        "doc_id", "line_no", F.coalesce("root", "line_id").alias("group_id")), "line-groups")
    first = grouped.where("group_id is not null").groupBy("group_id").agg(
        F.min(F.struct("doc_id", "line_no")).alias("first"))
    return grouped.join(first, "group_id", "left").select(
        "doc_id", "line_no", "group_id", F.coalesce(
            F.struct("doc_id", "line_no") == F.col("first"), F.lit(True)).alias("kept"))
