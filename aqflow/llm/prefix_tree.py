"""Tree of the beginnings that conversations share.

Conversations are sorted by their turns, so those that begin alike stand together,
and every shared beginning is an interval of the order.  For each row we keep how
many turns it shares with the row before.  A sparse table of minima over these
numbers answers "does everything in this range share d turns?" at once, and each
beginning finds both ends of its interval by binary search on it, independently of
all others.  The order is worked on in blocks.  Only beginnings that reach over the
edge of a block are brought together afterwards, by sums and minima.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqflow.llm.tables import written

# Bytes of a turn's digest in a path.
DIGEST = 16

FOUND = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_tokens bigint, ends_sha256 string, node binary, "
         "parent_node binary, place bigint, ends string")
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", "ends_sha256"]


def digest_turns(turns: DataFrame, id_column: str = "conv_id", order_column: str = "turn",
                 role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: (conv_id, turns), each turn a digest and its text's length.

    Turns stand in their order, null first; equal ones by digest.  A null role or
    text counts as an empty one.  Rows without an id belong to no conversation.
    A conversation's digests must fit into one row, some 30 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    small = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conv_id"), F.struct(
            F.col(order_column).alias("at"),
            F.unhex(F.md5(F.concat(F.char_length(role), F.lit(":"), role, text))).alias("digest"),
            F.char_length(text).alias("chars")).alias("turn"))
    return small.groupBy("conv_id").agg(F.transform(
        F.sort_array(F.collect_list("turn")),
        lambda turn: F.struct(turn.digest.alias("digest"), turn.chars.alias("chars"))).alias("turns"))


def turns_shared(paths: list[bytes]) -> np.ndarray:
    """How many first turns each path shares with the one before it; -1 for the first."""
    lengths = np.array([len(path) // DIGEST for path in paths])
    halves = np.frombuffer(b"".join(paths), np.int64).reshape(-1, DIGEST // 8)
    start = np.cumsum(lengths) - lengths
    shared = np.minimum(lengths[1:], lengths[:-1])
    row = np.repeat(np.arange(len(shared)), shared)
    turn = np.arange(len(row)) - (np.cumsum(shared) - shared)[row]
    differs = np.flatnonzero((halves[start[row] + turn] != halves[start[row + 1] + turn]).any(axis=1))
    np.minimum.at(shared, row[differs], turn[differs])
    return np.concatenate([[-1], shared])


def with_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add how many turns each row of a sorted partition shares with the rows around it."""
    held = None
    for batch in batches:
        batch = batch.assign(before=-1, after=-1)
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        if batch.empty:
            continue
        shared = turns_shared(list(batch["path"]))
        shared[0] = batch["before"].iloc[0]
        batch = batch.assign(before=shared, after=np.append(shared[1:], -1))
        yield batch.iloc[:-1]
        held = batch.iloc[-1:]
    if held is not None:
        yield held


def minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry i of level k is the minimum of 2**k values from i on."""
    levels = [values]
    while len(levels[-1]) > 1 << (len(levels) - 1):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def extents(shared: np.ndarray, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row around each ``row`` that share ``depth`` turns with it."""
    left, right, last = row.copy(), row.copy(), len(shared) - 1
    for level, table in reversed(list(enumerate(minima(shared)))):
        step = 1 << level
        at = np.minimum(right + 1, len(table) - 1)
        right += step * ((right + step <= last) & (table[at] >= depth))
        at = np.maximum(left - step + 1, 0)
        left -= step * ((left >= step) & (table[np.minimum(at, len(table) - 1)] >= depth))
    return left, right


def smallest(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Minimum of the values in each range."""
    tables, found = minima(values), np.empty(len(left), values.dtype)
    level = np.frexp(right - left + 1)[1] - 1
    for k in np.unique(level):
        at = np.flatnonzero(level == k)
        found[at] = np.minimum(tables[k][left[at]], tables[k][right[at] - (1 << k) + 1])
    return found


def running(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2... values."""
    return np.concatenate([[0], np.cumsum(values)])


def block_nodes(block: pd.DataFrame) -> pd.DataFrame:
    """What a block of neighbouring rows says about every beginning in it.

    A beginning that no row outside the block has is complete.  Others carry
    ``node``, and all their numbers can be added up over blocks, because
    ``before`` tells which row of the whole order is the first to have them.
    """
    convs, paths = block["conv_id"].to_numpy(np.int64), list(block["path"])
    before, after = block["before"].to_numpy(np.int64), block["after"].to_numpy(np.int64)
    length = np.array([len(path) // DIGEST for path in paths])
    chars = running(np.concatenate([np.asarray(c, np.int64) for c in block["chars"]]))
    first_turn = running(length)[:-1]

    def chars_until(row, turns):
        return chars[first_turn[row] + np.maximum(turns, 0)] - chars[first_turn[row]]

    row = np.repeat(np.arange(len(block)), length + 1)
    depth = np.arange(len(row)) - (first_turn + np.arange(len(block)))[row]
    left, right = extents(before, row, depth)
    conv_id = smallest(convs, left, right)
    crossing = ((left == 0) & (before[0] >= depth)) | (
        (right == len(block) - 1) & (after[-1] >= depth))

    everyone = np.arange(len(block))
    whole = chars_until(everyone, length)
    total, leaves = running(whole), running(after < length)
    fresh = running(whole - chars_until(everyone, before))
    # Rows that bring a new child to depth d, in the order of d.
    branching = np.flatnonzero(length > before)
    branches = np.sort(before[branching] * len(block) + branching)
    alike = np.append(np.flatnonzero((before != length) | (np.append(-1, length[:-1]) != length)), len(block))

    at = np.flatnonzero(left == row)
    l, r, d = left[at], right[at], depth[at]
    members = r - l + 1
    # Characters of all members from this turn on, less those of each different turn.
    saved = total[r + 1] - total[l] - members * chars_until(l, d - 1) - (
        fresh[r + 1] - fresh[l + 1] + whole[l] - chars_until(l, np.maximum(d - 1, before[l])))
    children = np.searchsorted(branches, d * len(block) + r, "right") - np.searchsorted(
        branches, d * len(block) + l, "right") + ((before[l] <= d) & (length[l] > d))
    until = np.where(length[l] == d, alike[np.searchsorted(alike, l, "right")], l)

    names = convs.astype(str)
    ends = [",".join(names[a:b]) for a, b in zip(l, until)]
    top = d == 0
    open_node, open_parent = crossing[at], crossing[at - 1] & ~top

    def name(i, turns, wanted):
        return hashlib.blake2b(paths[i][:DIGEST * turns], digest_size=DIGEST).digest() if wanted else None

    return pd.DataFrame({
        "conv_id": conv_id[at], "depth": d,
        "parent_conv_id": pd.Series(conv_id[at - 1], dtype="Int64").mask(top | open_parent),
        "n_convs": members, "n_children": children, "n_leaves": leaves[r + 1] - leaves[l],
        "saved_tokens": saved,
        "ends_sha256": [None if o else hashlib.sha256(e.encode()).hexdigest()
                        for o, e in zip(open_node, ends)],
        "node": [name(i, n, o) for i, n, o in zip(l, d, open_node)],
        "parent_node": [name(i, n - 1, o) for i, n, o in zip(l, d, open_parent)],
        "place": block["place"].iloc[0],
        "ends": [e if o and e else None for o, e in zip(open_node, ends)],
    })


def hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One hash for each node over its lists of ids, which arrive in order."""
    node, state = None, None
    for batch in batches:
        done = []
        for current, ends in zip(batch["node"], batch["ends"]):
            if current == node:
                state.update(b",")
            else:
                done.append((node, state and state.hexdigest()))
                node, state = current, hashlib.sha256()
            state.update(ends.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"]).dropna()
    if state is not None:
        yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])


def border_values(order: DataFrame) -> dict[int, dict[str, int]]:
    """Turns shared across the borders of the partitions that the order was written in.

    Two rows come here for each partition.
    """
    rows = order.where("before < 0 or after < 0").select("place", "path", "before", "after").orderBy(
        "place").collect()
    found: dict[int, dict[str, int]] = {}
    for above, below in zip(rows, rows[1:]):
        if above["after"] < 0 and below["before"] < 0:
            shared = int(turns_shared([bytes(above["path"]), bytes(below["path"])])[1])
            found.setdefault(above["place"], {})["after"] = shared
            found.setdefault(below["place"], {})["before"] = shared
    return found


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """Every different beginning of the conversations, as a tree.

    ``conversations`` has one row (conv_id, turns) each, as from ``digest_turns``;
    ``turns`` may be empty or null.  A row of the result is a sequence of ``depth``
    first turns; depth 0 is the root, which all conversations have.  It is named by
    the smallest conv_id among its ``n_convs`` members.  ``n_leaves`` counts the
    nodes without children below it (itself included), ``saved_tokens`` the
    characters below and in it that repeat an earlier conversation's, and
    ``ends_sha256`` hashes the ids of the members that end here.

    No conversations give no nodes.  Repeated rows count as members each time.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<digest: binary, chars: int>>"))
    paths = conversations.select("conv_id", F.unhex(F.array_join(F.transform(
        turns, lambda turn: F.hex(turn.digest)), "")).alias("path"), F.transform(
        turns, lambda turn: turn.chars).alias("chars"))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").withColumn(
        "place", F.monotonically_increasing_id())
    order = written(ordered.mapInPandas(
        with_neighbours, "conv_id bigint, path binary, chars array<int>, place bigint, "
        "before bigint, after bigint"), "conversation-order")
    borders = border_values(order)

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            place = batch["place"].to_numpy()
            for column in ("before", "after"):
                batch[column] = [borders.get(at, {}).get(column, value) if value < 0 else value
                                 for at, value in zip(place, batch[column])]
            for block in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(place) != 1) + 1):
                if len(block):
                    yield block_nodes(batch.iloc[block])

    found = written(order.mapInPandas(nodes, FOUND), "conversation-nodes")
    crossing = found.where("node is not null")
    ends = crossing.where("ends is not null").select("node", "place", "ends").repartition(
        "node").sortWithinPartitions("node", "place").mapInPandas(hash_ends, "node binary, ends_sha256 string")
    merged = written(crossing.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.first("parent_node").alias("parent_node"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).join(
        ends, "node", "left").withColumn("ends_sha256", F.coalesce(
            "ends_sha256", F.sha2(F.lit(""), 256))), "crossing-nodes")

    # Complete nodes below complete ones need nothing more; the others lack their parent's name.
    no_parent = F.lit(None).cast("long").alias("parent_conv_id")
    complete = found.where("node is null and parent_node is null").select(NODE)
    top = merged.where("parent_node is null").withColumn("parent_conv_id", no_parent).select(NODE)
    columns = [c for c in NODE if c != "parent_conv_id"]
    orphans = found.where("node is null and parent_node is not null").select(*columns, "parent_node").unionByName(
        merged.where("parent_node is not null").select(*columns, "parent_node"))
    parents = merged.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id"))
    return complete.unionByName(top).unionByName(
        orphans.join(parents, "parent_node").select(NODE))


def conversation_tree(turns: DataFrame, **columns: str) -> DataFrame:
    """The tree of all conversations in a table with one row per turn."""
    return prefix_tree(digest_turns(turns, **columns))
