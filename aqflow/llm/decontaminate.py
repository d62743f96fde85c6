"""Find benchmark passages in documents, reworded ones included, by latent semantic search."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Words in a passage; passages start every half of it.
PASSAGE = 64
# Dimensions of a latent space, and the most items that share one: each item then lies
# wholly in its space, however many there are.
DIMENSIONS = 200
# Passages at least this similar to an item are compared with it word by word.
CANDIDATE_COSINE = 0.5
# Words in more than this share of all documents have no weight, unless an item
# would lose most of its words: it may be short, or copied all over the corpus.
STOP_WORD_SHARE = 0.1
# Share of an item's words found in order that is a leak by itself, and that
# is one if the passage also holds the item's answer.
LEAK, LEAK_WITH_ANSWER = 0.75, 0.5
ENDINGS = ("", ".", ",", ";", ":", "!", "?")


def item_words(text: str) -> list[str]:
    return [word.rstrip(".,;:!?") for word in text.lower().split()]


def answer_words(text: str) -> set[str]:
    """Words of the item's last sentence, which holds the answer."""
    sentences = [s for s in re.split(r"(?<=[.!?])\s+|\n", text.strip()) if s.strip()]
    return set(item_words(sentences[-1])) if sentences else set()


def in_order(item: list[str], passage: list[str]) -> int:
    """Length of the longest common subsequence, one bit for each word of the item."""
    places: dict[str, int] = {}
    for at, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << at
    full = (1 << len(item)) - 1
    open_places = full
    for word in passage:
        if hit := open_places & places.get(word, 0):
            open_places = (open_places + hit | open_places - hit) & full
    return len(item) - open_places.bit_count()


class Items:
    """Benchmark items with the vocabulary that all vectors are made of.

    Only words of the benchmark matter to a comparison with it, so the
    vocabulary is bounded by the benchmark, not by the corpus.
    """

    def __init__(self, rows: list[tuple[int, str]]):
        texts = [(key, text) for key, text in rows if text and item_words(text)]
        self.ids = [key for key, _ in texts]
        self.words = [item_words(text) for _, text in texts]
        self.different = [set(words) for words in self.words]
        self.answers = [answer_words(text) for _, text in texts]
        self.vocabulary = sorted({word for words in self.words for word in words if word})
        self.forget(np.zeros(len(self.vocabulary), bool))

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the vocabulary's words in a text, and which words they are."""
        places = self.places
        found = [(at, places[word]) for at, word in enumerate(words) if word in places]
        positions, encoded = np.array(found, np.int64).reshape(-1, 2).T
        return positions, encoded

    def forget(self, dropped: np.ndarray) -> None:
        """Take words out of the vocabulary."""
        self.vocabulary = [w for w, drop in zip(self.vocabulary, dropped) if not drop]
        self.places = {word + ending: at for at, word in enumerate(self.vocabulary)
                       for ending in ENDINGS}


def passages(length: int, positions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sums of the word vectors in every passage of a text with that many words."""
    half = PASSAGE // 2
    sums = np.zeros((-(-length // half), vectors.shape[1]), np.float32)
    if len(positions):
        segments = positions // half
        first = np.flatnonzero(np.diff(segments, prepend=-1))
        sums[segments[first]] = np.add.reduceat(vectors, first, axis=0)
        sums[:-1] += sums[1:].copy()
    return sums


def word_weights(docs: DataFrame, items: Items) -> np.ndarray:
    """Inverse document frequency of every vocabulary word over all documents."""
    size = len(items.vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, texts = np.zeros(size + 1, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen = set(map(items.places.get, (text or "").lower().split())) - {None}
                found[list(seen)] += 1
            texts += len(batch)
        found[size] = texts
        counted = found.nonzero()[0]
        yield pd.DataFrame({"word": counted, "n": found[counted]})

    rows = docs.select("text").mapInPandas(count, "word int, n bigint").groupBy("word").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size + 1)
    counts[rows["word"].to_numpy(int)] = rows["n"].to_numpy(float)
    weights = np.log((counts[size] + 1) / (counts[:size] + 1))
    common = counts[:size] > STOP_WORD_SHARE * counts[size]
    dropped = common.copy()
    for words in items.different:
        own = [items.places[word] for word in words if word]
        if 2 * common[own].sum() > len(own):
            dropped[own] = False
    # A word in every document still tells items apart a little.
    return np.where(dropped, 0.0, np.maximum(weights, 1e-3))


def latent_space(benchmark: DataFrame, items: Items, weights: np.ndarray) -> np.ndarray:
    """Directions of the words in the latent space, by randomised SVD.

    For the matrix A of the items' weighted word counts, Spark sums A'(A G)
    over items for a random block G, and once more for an orthonormal basis of
    the result; what reaches the driver has a row per vocabulary word.  The
    space is spanned by the items, since only nearness to them matters; words
    that occur together in items come to lie together in it.
    """
    size = len(items.vocabulary)
    width = min(DIMENSIONS + 8, size)

    def multiply(block: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((size, width))
            for batch in batches:
                for text in batch["text"]:
                    words, counts = np.unique(items.encode(item_words(text))[1], return_counts=True)
                    row = counts * weights[words]
                    row /= max(np.linalg.norm(row), 1e-9)  # short items count as much as long ones
                    total[words] += np.outer(row, row @ block[words])
            seen = np.abs(total).sum(axis=1).nonzero()[0]
            if len(seen):
                yield pd.DataFrame({"word": seen, "row": list(total[seen])})

        rows = benchmark.where("text is not null").mapInPandas(
            partial, "word int, row array<double>").groupBy("word").agg(F.array(*[
                F.sum(F.get("row", F.lit(i))) for i in range(width)]).alias("row")).collect()
        product = np.zeros((size, width))
        for word, row in rows:
            product[word] = row
        return product

    basis = np.linalg.qr(multiply(np.random.default_rng(11).standard_normal((size, width))))[0]
    projected = basis.T @ multiply(basis)
    values, turns = np.linalg.eigh((projected + projected.T) / 2)
    top = np.argsort(values)[::-1][:DIMENSIONS]
    return basis @ turns[:, top]


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def latent_spaces(spark: SparkSession, items: Items, weights: np.ndarray
                  ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A latent space for every block of items, in their order: (places, vectors, targets).

    ``places`` has the row of each vocabulary word in ``vectors``, or -1 for
    words that the block's items lack; ``targets`` has a row per item.
    """
    spaces = []
    for block in np.array_split(np.arange(len(items.ids)), -(-len(items.ids) // DIMENSIONS)):
        texts = spark.createDataFrame([(" ".join(items.words[at]),) for at in block], "text string")
        encoded = [items.encode(items.words[at])[1] for at in block]
        own = np.unique(np.concatenate(encoded))
        places = np.full(len(weights), -1)
        places[own] = np.arange(len(own))
        vectors = (latent_space(texts, items, weights) * weights[:, None])[own].astype(np.float32)
        targets = unit_rows(np.stack([vectors[places[words]].sum(axis=0) for words in encoded]))
        spaces.append((places, vectors, targets))
    return spaces


def compare(length: int, positions: np.ndarray, encoded: np.ndarray, places: np.ndarray,
            vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Cosine of every passage of a text with every item of one latent space."""
    rows = places[encoded]
    known = rows >= 0
    return unit_rows(passages(length, positions[known], vectors[rows[known]])) @ targets.T


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
               text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text") -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, cosine, in_order, word_no.

    Every passage of every whole text is compared with all items in the latent
    space; for similar ones the longest common subsequence of words decides,
    together with the item's last sentence when only part of it matches.  One
    row per document and item, with the best passage; clean documents have
    none.  Null texts and items are skipped, and so are items without words.
    The benchmark is held in memory and must be small beside a worker's.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                         F.col(text_column).alias("text"))
    benchmark = benchmark.select(F.col(item_column).cast("long").alias("item_id"),
                                 F.col(item_text_column).alias("text"))
    items = Items([tuple(row) for row in benchmark.collect()])
    schema = "doc_id bigint, item_id bigint, cosine double, in_order double, word_no bigint"
    if not items.ids:
        return docs.sparkSession.createDataFrame([], schema)
    weights = word_weights(source, items)
    items.forget(weights == 0)
    weights = weights[weights > 0]
    spaces = latent_spaces(docs.sparkSession, items, weights)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text in zip(batch["doc_id"], batch["text"]):
                words = (text or "").lower().split()
                if not words:
                    continue
                positions, encoded = items.encode(words)
                cosines = np.hstack([compare(len(words), positions, encoded, *space)
                                     for space in spaces])
                candidates = np.argwhere(cosines >= CANDIDATE_COSINE).tolist()
                if candidates:
                    words = [word.rstrip(".,;:!?") for word in words]
                for at, item in candidates:
                    own, different = items.words[item], items.different[item]
                    first = max(0, at * PASSAGE // 2 - len(own))
                    near = words[first:at * PASSAGE // 2 + PASSAGE + len(own)]
                    if 2 * len(different.intersection(near)) < len(different):
                        continue
                    share = in_order(own, near) / len(own)
                    answer = items.answers[item]
                    answered = 2 * len(answer.intersection(near)) > len(answer)
                    if share >= LEAK or share >= LEAK_WITH_ANSWER and answered:
                        found.append((key, items.ids[item], float(cosines[at, item]), share,
                                      at * PASSAGE // 2))
            yield pd.DataFrame(found, columns=["doc_id", "item_id", "cosine", "in_order", "word_no"])

    best = F.max(F.struct("in_order", "cosine", "word_no")).alias("best")
    return source.mapInPandas(search, schema).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.cosine", "best.in_order", "best.word_no")
