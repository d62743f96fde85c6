"""Quality rules: plain counts first, then divergence from what a language looks like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqflow.llm.tables import written
from aqflow.llm.text import SPACES, with_computed, words

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "for", "that", "with", "on", "was", "are",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "ist", "ein", "eine", "nicht",
    "de", "la", "le", "et", "les", "des", "un", "une", "que", "est", "pour", "dans",
    "el", "y", "los", "se", "las", "por", "para", "con", "no", "una", "su", "al",
)
CHAR_CLASSES = ("ascii_letters", "other_letters", "digits", "symbols", "punctuation")

MIN_WORDS = 50
# Jensen-Shannon distances (0 to 1) up to which a text counts as its language.
MAX_CHAR_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.4
# Histograms of shorter texts say too little to be compared.
MIN_COMPARED_WORDS = 50


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def with_repeated_words(frame: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words in three-word windows found twice or more in the text.

    Windows are sorted by hash, so equal ones become neighbours.  The positions
    of those with an equal neighbour are put back in order, and each adds the
    words up to the next one, three at most.
    """
    frame = frame.withColumn("hashes", F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(1), F.size("words") - 2), lambda i: F.xxhash64(
            F.element_at("words", i), F.element_at("words", i + 1),
            F.element_at("words", i + 2)))))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    frame = frame.withColumn("windows", F.when(repeats, F.sort_array(F.transform(
        "hashes", lambda hash, at: F.struct(hash.alias("hash"), at.alias("at"))))))
    frame = frame.withColumn("places", F.sort_array(F.transform(F.filter(
        "windows", lambda window, i: F.coalesce(
            F.get("windows", i - 1).hash == window.hash, F.lit(False)) | F.coalesce(
            F.get("windows", i + 1).hash == window.hash, F.lit(False))),
        lambda window: window["at"])))
    covered = F.aggregate(F.transform("places", lambda place, i: F.least(
        F.lit(3), F.coalesce(F.get("places", i + 1) - place, F.lit(3)))),
        F.lit(0), lambda total, n: total + n)
    return frame.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def character_counts(docs: DataFrame, id_column: str, text_column: str,
                     language_column: str) -> DataFrame:
    """Words and histograms of character classes, common words and other words."""
    frame = docs.select(
        F.col(id_column).alias("doc_id"), F.col(language_column).alias("lang"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    frame = frame.withColumn("words", words(F.col("text")))
    # Each step removes one class; what it shortens the text by is the class's count.
    left = ["packed", "no_ascii", "no_letters", "no_digits", "no_symbols"]
    frame = frame.withColumn("packed", F.array_join("words", ""))
    for before, after, pattern in zip(left, left[1:], (
            "[A-Za-z]+", r"\p{L}+", "[0-9]+", r"[#*$%&|<>]+")):
        frame = frame.withColumn(after, F.regexp_replace(before, pattern, ""))
    # Each common word stands between bars; taking it out shortens the string by its count.
    found = F.filter(F.split(F.lower("text"), SPACES), lambda word: word.isin(*COMMON_WORDS))
    frame = with_computed(frame, found=found)
    frame = with_computed(frame, common=F.concat(
        F.lit("|"), F.array_join("found", "||"), F.lit("|")))
    chars = [F.length(b) - F.length(a) for b, a in zip(left, left[1:])] + [F.length(left[-1])]
    counts = F.array(*[(F.length("common") - F.length(F.replace(
        "common", F.lit(f"|{word}|"), F.lit("")))) / (len(word) + 2) for word in COMMON_WORDS],
        (F.size("words") - F.size("found")).cast("double"))
    return frame.select("doc_id", "lang", "text", "words",
                        F.length("packed").cast("long").alias("word_chars"),
                        F.array(*chars).cast("array<double>").alias("chars"),
                        counts.alias("common_words"))


def with_totals(counts: DataFrame) -> DataFrame:
    """Adds the sizes of both histograms, null if empty."""
    return with_computed(
        counts, n_chars=F.nullif(array_sum(F.col("chars")), F.lit(0.0)),
        n_common=F.nullif(array_sum(F.col("common_words")), F.lit(0.0)))


def language_references(counts: DataFrame) -> DataFrame:
    """Shares over all texts of every language: (lang, all_chars, all_common_words)."""
    def summed(column: str, length: int) -> Column:
        return F.array(*[F.sum(F.get(column, F.lit(i))) for i in range(length)])

    sums = counts.groupBy("lang").agg(
        summed("chars", len(CHAR_CLASSES)).alias("chars"),
        summed("common_words", len(COMMON_WORDS) + 1).alias("common_words"))
    return with_totals(sums).select(
        "lang", shares(F.col("chars"), F.col("n_chars")).alias("all_chars"),
        shares(F.col("common_words"), F.col("n_common")).alias("all_common_words"))


def shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda n: n / total)


def distance(ours: Column, theirs: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares; null if one is null."""
    def part(share: Column, other: Column) -> Column:
        return F.when(share > 0, share * F.log2(2 * share / (share + other))).otherwise(0.0)

    return F.sqrt(F.greatest(F.lit(0.0), array_sum(F.zip_with(
        ours, theirs, lambda p, q: (part(p, q) + part(q, p)) / 2))))


def rate_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 language_column: str = "lang") -> DataFrame:
    """Plain counts, the base verdict and the final verdict for every document.

    The base rules fail texts under ``MIN_WORDS`` words or with more than half
    of their words in repeated three-word windows.  The others are kept while
    their histograms of character classes and common words stay close to those
    of all texts in their language.  Null texts count as empty and fail; texts without a
    language are compared with each other.  Repeated rows are judged alike.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = character_counts(docs, id_column, text_column, language_column)
    # A row of numbers per text; written, as the references and the verdicts both need it.
    rated = written(with_repeated_words(with_computed(counts, lines=lines)).select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), "word_chars",
        F.get("chars", F.lit(CHAR_CLASSES.index("symbols"))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", "chars", "common_words"), "text-counts")
    references = written(language_references(rated), "quality-references")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    long_enough = F.col("n_words") >= MIN_COMPARED_WORDS
    compared = with_totals(rated).alias("d").join(
        references.alias("r"), F.col("d.lang").eqNullSafe(F.col("r.lang")), "left").select(
        "d.*", failed.alias("base_failed"),
        F.when(long_enough, distance(shares(F.col("chars"), F.col("n_chars")), F.col("all_chars")
                                  )).alias("char_distance"),
        F.when(long_enough, distance(shares(F.col("common_words"), F.col("n_common")),
                                  F.col("all_common_words"))).alias("word_distance"))
    close = (F.coalesce("char_distance", F.lit(0.0)) <= MAX_CHAR_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & close).alias("kept"),
        "char_distance", "word_distance")
