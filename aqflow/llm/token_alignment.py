"""Align the tokens of two tokenizers, and count what they map to each other.

Both tokenizers cut the same bytes.  Where a cut of one meets a cut of the other, a
group of tokens ends; all tokens of a group are linked.  Documents are merged in
lockstep: two arrays point at the current token of every document on either side, and
one step moves all of them, each past the token that ends first.  Finished documents
leave the arrays, so long ones don't hold up the rest.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqflow.llm.tables import written

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
# A linked pair of ids is one number: the first id shifted by this many bits, and the second.
ID_BITS = 20
# Texts are merged in groups of so many characters, like lengths together.
GROUP_CHARS = 1_500_000
# Counts of so many frequent pairs (some 9 MB) are sent to the documents; those of all
# other pairs are joined by shuffling both.
SENT_PAIRS = 500_000

ALIGNED = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
           "groups string, pairs array<bigint>, times array<int>")

# How the byte-level vocabulary splits a text before it merges bytes.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The visible letter that stands for each byte in a byte-level vocabulary."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + at): byte for at, byte in enumerate(hidden)}


@lru_cache(maxsize=2)
def byte_tokenizer(path: str):
    """Encoder of a byte-level vocabulary, and the length of each token in bytes."""
    import tiktoken
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    letters = byte_letters()
    special = {token["id"] for token in model["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): number
             for token, number in model["model"]["vocab"].items() if number not in special}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


@lru_cache(maxsize=2)
def piece_tokenizer(path: str):
    """Encoder of a piece vocabulary, and the bytes of each piece."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(piece[3:5], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()
              for number, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return model, pieces


def joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and where each list starts in it."""
    ids = np.concatenate([np.array(part, np.int64) for part in lists])
    return ids, np.concatenate([[0], np.cumsum([len(part) for part in lists])])


def ends_in_document(lengths: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Byte offset in its document at which each token ends."""
    ends = np.cumsum(lengths)
    return ends - np.repeat((ends - lengths)[start[:-1]], np.diff(start))


def merge_in_lockstep(a_ends: np.ndarray, a_start: np.ndarray, b_ends: np.ndarray,
                      b_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of either side end a group."""
    a_cuts, b_cuts = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    a, b, stop = a_start[:-1].copy(), b_start[:-1].copy(), a_start[1:]
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        step_a, step_b = a_end <= b_end, b_end <= a_end
        cut = step_a & step_b
        a_cuts[a[cut]] = True
        b_cuts[b[cut]] = True
        a += step_a
        b += step_b
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return a_cuts, b_cuts


def group_texts(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, a_at: np.ndarray,
                b_at: np.ndarray, a_start: np.ndarray, b_start: np.ndarray) -> list[str]:
    """Groups of each document as text: ``a1,a2|b1;a3|b2,b3``.

    ``a_at`` and ``b_at`` are the tokens' places when the groups are laid out one
    after another.  Each id is written into a row of a table, followed by its mark.
    """
    ids, marks = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.uint8)
    ids[a_at], ids[b_at] = a, b
    marks[a_at], marks[b_at] = np.where(a_cuts, ord("|"), ord(",")), np.where(b_cuts, ord(";"), ord(","))
    width = len(str(ids.max()))
    numbers = np.arange(ids.max() + 1).astype(f"S{width}").view(np.uint8).reshape(-1, width)
    table = np.column_stack([numbers[ids], marks])
    filled = table != 0
    ends = np.cumsum(filled.sum(axis=1))[a_start[1:] + b_start[1:] - 1]
    text = table[filled].tobytes().decode()
    return [text[start:end - 1] for start, end in zip([0, *ends[:-1]], ends)]


def align(a_ids: list[list[int]], b_ids: list[list[int]], a_lengths: np.ndarray,
          b_lengths: np.ndarray) -> pd.DataFrame:
    """Groups and links of documents that both tokenizers cover whole, none of them empty."""
    a, a_start = joined(a_ids)
    b, b_start = joined(b_ids)
    a_cuts, b_cuts = merge_in_lockstep(ends_in_document(a_lengths[a], a_start), a_start,
                                       ends_in_document(b_lengths[b], b_start), b_start)
    # First token of every group, with one more at the end.
    a_first = np.concatenate([[0], np.flatnonzero(a_cuts) + 1])
    b_first = np.concatenate([[0], np.flatnonzero(b_cuts) + 1])
    a_group, b_group = np.cumsum(a_cuts) - a_cuts, np.cumsum(b_cuts) - b_cuts
    groups = group_texts(a, b, a_cuts, b_cuts, np.arange(len(a)) + b_first[a_group],
                         np.arange(len(b)) + a_first[b_group + 1], a_start, b_start)

    # Every token of side A meets all tokens that its group has on side B.
    partners = np.diff(b_first)[a_group]
    meets = np.repeat(np.arange(len(a)), partners)
    within = np.arange(len(meets)) - np.repeat(np.cumsum(partners) - partners, partners)
    document = np.repeat(np.arange(len(a_ids)), np.diff(a_start))
    links = np.sort((document[meets] << 2 * ID_BITS) + (a[meets] << ID_BITS)
                    + b[b_first[a_group[meets]] + within])
    different = np.flatnonzero(np.concatenate([[True], links[1:] != links[:-1]]))
    times = np.diff(np.append(different, len(links))).astype(np.int32)
    owner = links[different] >> 2 * ID_BITS
    split = np.searchsorted(owner, np.arange(1, len(a_ids)))
    return pd.DataFrame({
        "n_a": np.diff(a_start), "n_b": np.diff(b_start),
        "n_groups": np.add.reduceat(a_cuts, a_start[:-1], dtype=np.int64),
        "n_links": np.add.reduceat(partners, a_start[:-1]), "groups": groups,
        "pairs": np.split(links[different] & (1 << 2 * ID_BITS) - 1, split), "times": np.split(times, split)})


def align_texts(docs: DataFrame, byte_vocabulary: str | None = None, piece_vocabulary: str | None = None,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of each text under two vocabularies, in groups that cover the same bytes.

    Returns row (unique), doc_id, the numbers of tokens, groups and links, ``groups`` as
    text, and the different linked id pairs with how often each occurs (see ``ID_BITS``).

    The first vocabulary reads a space and the text; the second puts the space there
    itself.  Strings of special tokens are plain text.  Texts that are null, empty or
    not covered byte by byte have no tokens.  Repeated rows give repeated results.  The
    vocabulary files, in the folder TOKENIZER_DIR by default, must lie on every machine.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_path = byte_vocabulary or os.path.join(folder, BYTE_VOCABULARY)
    piece_path = piece_vocabulary or os.path.join(folder, PIECE_VOCABULARY)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bytewise, a_lengths = byte_tokenizer(byte_path)
        piecewise, pieces = piece_tokenizer(piece_path)
        b_lengths = np.array([len(piece) for piece in pieces])
        for batch in batches:
            size = batch["text"].str.len().fillna(0)
            batch = batch.iloc[np.argsort(size, kind="stable")]
            for _, group in batch.groupby(np.sort(size).cumsum() // GROUP_CHARS):
                texts = [text or "" for text in group["text"]]
                b_ids = piecewise.encode(texts, num_threads=1)
                whole = np.array([bool(text) and b"".join(map(pieces.__getitem__, ids)) == b" " + text.encode()
                                  for text, ids in zip(texts, b_ids)])
                found = group[["row", "doc_id"]].reset_index(drop=True)
                if whole.any():
                    covered = np.flatnonzero(whole)
                    aligned = align([bytewise.encode_ordinary(" " + texts[at]) for at in covered],
                                    [b_ids[at] for at in covered], a_lengths, b_lengths)
                    yield pd.concat([found.iloc[covered].reset_index(drop=True), aligned], axis=1)
                if not whole.all():
                    nothing = [np.array([], np.int64)] * int((~whole).sum())
                    yield found[~whole].assign(n_a=0, n_b=0, n_groups=0, n_links=0, groups="",
                                               pairs=nothing, times=nothing)

    return docs.select(F.monotonically_increasing_id().alias("row"),
                       F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text")).mapInPandas(encode, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each pair: (pair, documents, best).

    ``best`` tells whether no other pair with the same first id is linked in more.
    """
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count("*").alias("documents"))
    # A first id has at most as many pairs as the second vocabulary has ids.
    same_first = Window.partitionBy(F.shiftright("pair", ID_BITS))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(same_first))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add how usual each document's links are: count_sum and n_best.

    ``aligned`` has the columns row, pairs and times of ``align_texts`` and must be a
    written table.  ``count_sum`` adds up, over all links, how many documents link the
    same two ids; ``n_best`` counts the links that are the most usual of their first id.
    """
    counts = written(pair_counts(aligned), "pair-counts")
    frequent = counts.orderBy(F.desc("documents"), "pair").limit(SENT_PAIRS).toPandas().sort_values("pair")
    # The last entry is no pair, but lies behind all of them.
    known, documents, best = (np.append(frequent[column].to_numpy(np.int64), last) for column, last in (
        ("pair", np.iinfo(np.int64).max), ("documents", 0), ("best", 0)))
    columns = [c for c in aligned.columns if c not in ("pairs", "times")]

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs, start = np.concatenate([[], *batch["pairs"]]).astype(np.int64), [
                0, *np.cumsum([len(p) for p in batch["pairs"]])]
            times = np.concatenate([[], *batch["times"]]).astype(np.int64)
            at = np.searchsorted(known, pairs)
            found = known[at] == pairs
            sums = np.concatenate([[0], np.cumsum(found * documents[at] * times)])
            bests = np.concatenate([[0], np.cumsum(found * best[at] * times)])
            rare = [np.flatnonzero(~found[a:b]) + a for a, b in zip(start, start[1:])]
            yield batch[columns].assign(
                count_sum=np.diff(sums[start]), n_best=np.diff(bests[start]),
                rare_pairs=[pairs[r] for r in rare], rare_times=[times[r] for r in rare])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name in columns)
    rated = written(aligned.mapInPandas(
        rate, f"{fields}, count_sum bigint, n_best bigint, rare_pairs array<bigint>, rare_times array<bigint>"),
        "rated-links")
    rare = rated.select("row", F.inline(F.arrays_zip("rare_pairs", "rare_times"))).withColumnRenamed(
        "rare_pairs", "pair").join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("documents") * F.col("rare_times")).alias("rare_sum"),
        F.sum(F.when(F.col("best"), F.col("rare_times")).otherwise(0)).alias("rare_best"))
    return rated.join(rare, "row", "left").select(
        *columns, (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"))
