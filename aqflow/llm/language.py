"""Identify languages by fusing text, declarations, addresses and host habits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqflow.llm.tables import written
from aqflow.llm.text import unit_hash

# About this many declared texts of each language train its likelihoods, or all if it has
# fewer; every text is classified.
TRAINING_TEXTS = 4000
# Hash buckets for byte trigrams.
BUCKETS = 1 << 15
# Overlapping trigrams repeat each other's evidence; a third of it counts.
TEXT_WEIGHT = 1 / 3
# Pseudo-observations that draw a host's habits towards its domain's, and a domain's to all.
PRIOR_STRENGTH = 10.0
UNKNOWN = "und"


def trigrams(text: str) -> np.ndarray:
    """Hash buckets of the text's byte trigrams, digits and letter case set aside."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    data = data[(data < 48) | (data > 57)].astype(np.uint32)
    mixed = data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA6B + data[2:] * 0xC2B2AE35
    return (mixed ^ (mixed >> 15)) % BUCKETS


def train(docs: DataFrame, seed: int = 5) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each trigram bucket in each.

    ``docs`` has doc_id, text and declared.  The languages are those of all
    texts, and each has a sample of its own, so a rare one is known however
    large the others are.  Samples are drawn by a hash of the id and text, so
    they are the same in every run, and their trigrams are counted in Spark; the counts have at most ``BUCKETS`` rows per language.  The last
    column is the unknown language, in which every trigram is as likely.
    """
    labelled = docs.where(F.col("declared").isNotNull() & (F.length("text") > 0))
    sampled = labelled.join(F.broadcast(labelled.groupBy("declared").agg(
        (TRAINING_TEXTS / F.count("*")).alias("share"))), "declared").where(
        unit_hash(F.col("doc_id"), F.col("text"), seed=seed) < F.col("share"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("declared")["text"]:
                found = np.zeros(BUCKETS, np.int64)
                for text in texts:
                    found += np.bincount(trigrams(text), minlength=BUCKETS)
                seen = found.nonzero()[0]
                yield pd.DataFrame({"declared": language, "bucket": seen, "n": found[seen]})

    counted = sampled.select("declared", "text").mapInPandas(
        count, "declared string, bucket int, n bigint")
    rows = counted.groupBy("declared", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["declared"].unique())
    counts = np.full((BUCKETS, len(languages) + 1), 0.01)
    for place, language in enumerate(languages):
        own = rows[rows["declared"] == language]
        counts[own["bucket"].to_numpy(int), place] += own["n"].to_numpy(float)
    return [*languages, UNKNOWN], np.log(counts / counts.sum(axis=0)).astype(np.float32)


def score_texts(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """Replace text by its log-likelihood in each language; null without a trigram."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [trigrams(text or "") for text in batch.pop("text")]
            yield batch.assign(likelihoods=[
                (table[buckets].sum(axis=0, dtype=np.float64) * TEXT_WEIGHT).tolist()
                if len(buckets) else None for buckets in found])

    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(*[f.name for f in kept], "text").mapInPandas(
        score, f"{schema}, likelihoods array<double>")


def language_counts(scored: DataFrame, key: str, languages: int) -> DataFrame:
    """How many texts of each value of ``key`` look most like each language."""
    return scored.where(F.col(key).isNotNull() & F.col("best").isNotNull()).groupBy(key).agg(
        F.array(*[F.count(F.when(F.col("best") == i, 1)) for i in range(languages)]).alias("n"))


def value_evidence(counts: DataFrame, key: str, totals: list[int]) -> DataFrame:
    """Log-probability of a declared value or an address suffix, given each language."""
    everywhere = F.array(*[F.lit(float(n)) for n in totals])
    all_texts = float(sum(totals)) or 1.0
    share = F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b) / all_texts
    return counts.select(key, F.zip_with("n", everywhere, lambda n, total: F.log(
        (n + PRIOR_STRENGTH * share) / (total + PRIOR_STRENGTH))).alias(f"{key}_evidence"))


def smoothed(counts: Column, prior: Column) -> Column:
    """Shares from counts that start from ``PRIOR_STRENGTH`` observations of the prior."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.zip_with(counts, prior, lambda n, p: (n + PRIOR_STRENGTH * p) / (
        total + PRIOR_STRENGTH))


def identify_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       declared: Column | None = None, suffix: Column | None = None,
                       host: Column | None = None, domain: Column | None = None) -> DataFrame:
    """Most probable language of every text: doc_id, language, probability, kept.

    Adds up, per language, the text's log-likelihood, the evidence of the
    declared language and of the address suffix, and the host's prior.  What a
    declaration or suffix is worth is counted from all texts, so a host that
    declares everything English adds little.  Host priors are counts shrunk
    towards their domain's, and those towards all texts'.  Any of the four
    columns may be absent or null and then says nothing.

    A text without three characters, or one that fits the unknown language
    best, gets ``und`` and kept = false.  Without any declared text there is
    nothing to learn from, and every text gets ``und``.
    """
    absent = F.lit(None).cast("string")
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), *[
        (absent if column is None else column).alias(name) for name, column in (
            ("declared", declared), ("suffix", suffix), ("host", host), ("domain", domain))])
    languages, table = train(source)
    # Texts are scored once; what is written has a few numbers per text.
    best = F.array_position("likelihoods", F.array_max("likelihoods")).cast("int") - 1
    scored = written(score_texts(source, table), "language-scores").withColumn("best", best)

    n = len(languages)
    totals = list(scored.agg(*[F.count(F.when(F.col("best") == i, 1)) for i in range(n)]).first())
    everywhere = F.array(*[F.lit((count + 1) / (sum(totals) + n)) for count in totals])
    domains = language_counts(scored, "domain", n).select(
        "domain", smoothed(F.col("n"), everywhere).alias("domain_prior"))
    hosts = scored.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.max("domain").alias("domain")).join(
        language_counts(scored, "host", n), "host").join(domains, "domain", "left").select(
        "host", smoothed(F.col("n"), F.coalesce("domain_prior", everywhere)).alias("prior"))
    fused = scored.join(hosts, "host", "left")
    terms = [F.col("likelihoods"), F.transform(
        F.coalesce("prior", everywhere), lambda share: F.log(share))]
    for key in ("declared", "suffix"):
        evidence = value_evidence(language_counts(scored, key, n), key, totals)
        fused = fused.join(evidence, key, "left")
        terms.append(F.coalesce(f"{key}_evidence", F.array_repeat(F.lit(0.0), n)))
    posterior = terms[0]
    for term in terms[1:]:
        posterior = F.zip_with(posterior, term, lambda a, b: a + b)
    top = F.array_max("posterior")
    language = F.coalesce(F.get(F.array(*[F.lit(name) for name in languages]),
                                F.array_position("posterior", top).cast("int") - 1), F.lit(UNKNOWN))
    weights = F.aggregate("posterior", F.lit(0.0), lambda total, x: total + F.exp(x - top))
    return fused.withColumn("posterior", posterior).select(
        "doc_id", language.alias("language"), F.coalesce(1 / weights, F.lit(0.0)).alias("probability"),
        (language != UNKNOWN).alias("kept"))
