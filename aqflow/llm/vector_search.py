"""Nearest vectors by cosine, through partitions that a classifier has learned.

A sample of the vectors is linked to its nearest neighbours, and the graph of these
links is cut into parts of like size with few links between them.  A small classifier
learns which parts a vector's neighbours lie in.  It then gives every vector its most
probable part, and sends every query to as many of the most probable parts as hold the
wanted share of its neighbours.  There the query is compared with every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqflow.llm.tables import written
from aqflow.llm.text import unit_hash

# Vectors that the partition is learned from, at most, and neighbours linked to each.
SAMPLE, LINKS = 8192, 10
# A part has at least so many sampled vectors, and may exceed an even share by this factor.
LEAST_SAMPLED, SLACK = 128, 1.1
# Share of a query's neighbours that the parts it visits should hold.
COVERAGE = 0.95
HIDDEN, EPOCHS, BATCH, RATE = 128, 30, 256, 2e-3
# Vectors and queries that one group holds about, and queries compared in one step.
BLOCK, STEP = 4096, 512


class Router(NamedTuple):
    """Weights of a network with one hidden layer."""

    enter: np.ndarray
    enter_bias: np.ndarray
    leave: np.ndarray
    leave_bias: np.ndarray

    def parts(self, units: np.ndarray) -> np.ndarray:
        """Probability of every part for every vector."""
        hidden = np.maximum(units @ self.enter + self.enter_bias, 0)
        scores = hidden @ self.leave + self.leave_bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def neighbour_graph(units: np.ndarray, links: int = LINKS) -> np.ndarray:
    """The nearest other vectors of each vector."""
    links = min(links, len(units) - 1)
    found = np.empty((len(units), links), np.int64)
    for start in range(0, len(units), 1024):
        near = units[start:start + 1024] @ units.T
        near[np.arange(len(near)), start + np.arange(len(near))] = -np.inf
        found[start:start + 1024] = np.argpartition(-near, links - 1, axis=1)[:, :links] if links else 0
    return found


def votes_for_parts(graph: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """How many neighbours of each vector lie in each part."""
    votes = np.zeros((len(part), parts))
    np.add.at(votes, (np.repeat(np.arange(len(part)), graph.shape[1]), part[graph].ravel()), 1)
    return votes


def cut_graph(units: np.ndarray, graph: np.ndarray, levels: int, rounds: int = 20) -> np.ndarray:
    """Parts of like size (2**levels of them) with few links between them.

    Halving along the main direction gives a first partition.  Then vectors move to
    the part that most of their neighbours are in, those that gain most first, as long
    as there is room.
    """
    part, parts = np.zeros(len(units), np.int64), 1 << levels
    for _ in range(levels):
        halved = part * 2
        for number in np.unique(part):
            rows = np.flatnonzero(part == number)
            centred = units[rows] - units[rows].mean(axis=0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            halved[rows[np.argsort(along, kind="stable")[len(rows) // 2:]]] += 1
        part = halved
    room = int(np.ceil(SLACK * len(units) / parts))
    for _ in range(rounds):
        votes = votes_for_parts(graph, part, parts)
        best = votes.argmax(axis=1)
        rows = np.arange(len(part))
        gain = votes[rows, best] - votes[rows, part]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for row in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if sizes[best[row]] < room:
                sizes[part[row]] -= 1
                sizes[best[row]] += 1
                part[row] = best[row]
                moved += 1
        if moved * 100 < len(part):
            break
    return part


def learn_router(units: np.ndarray, targets: np.ndarray, seed: int = 5) -> Router:
    """Train the classifier to give each vector its target shares (Adam on cross entropy)."""
    rng = np.random.default_rng(seed)
    width, parts = units.shape[1], targets.shape[1]
    weights = [rng.normal(0, np.sqrt(2 / width) * 2, (width, HIDDEN)), np.zeros(HIDDEN),
               rng.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, parts)), np.zeros(parts)]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(units))
        for start in range(0, len(order), BATCH):
            rows, step = order[start:start + BATCH], step + 1
            router = Router(*weights)
            hidden = np.maximum(units[rows] @ router.enter + router.enter_bias, 0)
            error = (router.parts(units[rows]) - targets[rows]) / len(rows)
            back = (error @ router.leave.T) * (hidden > 0)
            slopes = [units[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            for i, slope in enumerate(slopes):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope ** 2
                weights[i] = weights[i] - RATE * (mean[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return Router(*weights)


def learn_parts(units: np.ndarray, levels: int) -> Router:
    """The classifier for a partition of the sample's neighbour graph."""
    graph = neighbour_graph(units)
    part = cut_graph(units, graph, levels)
    votes = votes_for_parts(graph, part, 1 << levels)
    return learn_router(units, votes / np.maximum(1, votes.sum(axis=1, keepdims=True)))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1."""
    rows = np.stack(vectors.to_numpy()).astype(float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def parts_to_visit(chances: np.ndarray, coverage: float) -> list[np.ndarray]:
    """The most probable parts of each query, until they make up the wanted share."""
    order = np.argsort(-chances, axis=1, kind="stable")
    before = np.cumsum(np.take_along_axis(chances, order, axis=1), axis=1)
    visited = 1 + (before[:, :-1] < coverage).sum(axis=1)
    return [parts[:number] for parts, number in zip(order, visited)]


def nearest_in_block(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest rows of each query, with ties for the last place."""
    rows = rows.sort_values("vec_id", kind="stable")
    ids, units = rows["vec_id"].to_numpy(), unit_rows(rows["vector"])
    first = np.unique(ids, return_index=True)[1]
    found = []
    for start in range(0, len(queries), STEP):
        asked = queries["query_id"].to_numpy()[start:start + STEP]
        wanted = unit_rows(queries["wanted"].iloc[start:start + STEP])
        near = wanted @ units.T
        near[asked[:, None] == ids] = -np.inf
        best = near if len(first) == len(ids) else np.maximum.reduceat(near, first, axis=1)
        place = max(0, best.shape[1] - k)
        limit = np.partition(best, place, axis=1)[:, place]
        # A matrix product may round equal vectors differently, so finalists are measured anew.
        query, row = np.nonzero((near >= limit[:, None] - 1e-12) & (near > -np.inf))
        found.append(pd.DataFrame({"query_id": asked[query], "vec_id": ids[row],
                                   "score": (wanted[query] * units[row]).sum(axis=1)}))
    ranked = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return ranked.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, vector) of all rows that have a direction and the usual number of components."""
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    usual = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size(vector) == (usual["size"] if usual else 0))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, coverage: float = COVERAGE,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k nearest other vectors of each query: query_id, rank, vec_id, score.

    ``is_query`` selects the queries by the column vec_id.  The score is the cosine of
    the two vectors; ties go to the smaller vec_id.  ``coverage`` trades time for
    recall: a query visits the most probable parts until they hold this share of its
    neighbours by the classifier's estimate.  Vectors without neighbours of their own
    kind visit most parts, those in a cluster few.  The partition is learned from at
    most ``SAMPLE`` vectors; all vectors are indexed.

    Vectors that are null, zero or of unusual length, or hold null, NaN or infinite
    components, take no part.  Rows that repeat a vec_id are one candidate, as near as
    the nearest of them.
    """
    usable = usable_vectors(vectors, id_column, vector_column)
    share = SAMPLE / max(1, usable.count())
    sample = usable.where(unit_hash(F.col("vec_id")) < share).orderBy("vec_id").limit(SAMPLE).toPandas()
    levels = int(np.log2(max(1, len(sample) / LEAST_SAMPLED)))
    router = learn_parts(unit_rows(sample["vector"]), levels) if levels else None

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            chances = router.parts(unit_rows(batch["vector"])) if router else np.ones((len(batch), 1))
            visits = [parts if asks else None for parts, asks in zip(
                parts_to_visit(chances, coverage), batch["asks"])]
            yield batch[["vec_id", "vector"]].assign(part=chances.argmax(axis=1), visits=pd.Series(
                visits, index=batch.index, dtype=object))

    kind = usable.schema["vector"].dataType.simpleString()
    placed = written(usable.withColumn("asks", F.coalesce(is_query, F.lit(False))).mapInPandas(
        place, f"vec_id bigint, vector {kind}, part int, visits array<int>"), "placed-vectors")
    queries = placed.where("visits is not null").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("wanted"), F.explode("visits").alias("part"))

    # One row for each part: into how many groups its vectors and its queries are dealt.
    groups = F.broadcast(placed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("row_blocks")).join(
        queries.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("query_blocks")), "part"))
    keys = ["part", "row_block", "query_block"]

    def dealt(name: str, blocks: str) -> Column:
        return F.pmod(F.xxhash64(name), F.col(blocks))

    def each(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    rows = placed.join(groups, "part").select(
        "part", dealt("vec_id", "row_blocks").alias("row_block"), each("query_blocks").alias("query_block"),
        "vec_id", "vector")
    asked = queries.join(groups, "part").select(
        "part", each("row_blocks").alias("row_block"), dealt("query_id", "query_blocks").alias("query_block"),
        "query_id", "wanted")

    def compare(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_block(rows, queries, k)

    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        compare, "query_id bigint, vec_id bigint, score double")
    best = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
