"""Exact Jaccard join of documents on word n-grams, without comparing all pairs.

Three ideas keep the work near linear.  *Groups first:* sets that have a sampled
shingle in common are compared with one of them, which finds nearly all groups of
near copies; from then on only sets of different groups are paired.  *Skipping:* a set that
shares too few of its rarest shingles with other groups is done; the others are indexed only under
their rarest shingles, with the position of each; two entries of a list are paired
only if enough shingles remain behind both positions, and long lists are first
reduced by comparing blocks of entries with like positions.  *Derived answers:*
in a list that stays long one member becomes a pivot, and every other
member is stored as its difference from the pivot.  Sets close to the pivot are
linked through it, and two other members can only be linked if they share part of
their differences, so the differences are indexed in turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqflow.llm.components import connected_components
from aqflow.llm.tables import sent_if_small, written
from aqflow.llm.text import ascii_lower, unit_hash, with_computed, words

WORDS = 4
# Sets link when PART * intersection >= WHOLE * union, in whole numbers.
WHOLE, PART = 85, 100
# Lists up to this length are paired directly, longer ones get a pivot.
DIRECT = 64
# Documents sampled for common shingles, and how many of these are put last in
# the index order.  Both change the running time only.
SAMPLE, COMMON = 5000, 100_000
# Linked sets share at least this many hundredths of a set within slightly longer starts,
# and sets that share less with all others are left out early.  It changes the running time only.
SHARED = 5
# Up to this many pairs of whole sets are compared at once.
FEW_PAIRS = 1000
# The sketch of a set has at least this many bits for each token.
SKETCH_BITS = 2
# Each of these reorders the shingles, and the first in each order is a sample of the set.
ORDERS = np.array([0, 0x5A3C96E1780FB42D, -0x61C8864680B583EB, -0x3B92D41E6C07A5F9], np.int64)


def shingles(docs: DataFrame, size: int) -> DataFrame:
    """Hashes of each text's word n-grams; of the whole sequence if it is shorter."""
    tokens = F.col("words")
    split = with_computed(docs, words=words(ascii_lower(F.col("text"))))
    grams = F.transform(F.sequence(F.lit(1), F.size(tokens) - size + 1), lambda i: F.xxhash64(
        *[F.element_at(tokens, i + k) for k in range(size)]))
    return split.select("doc_id", F.when(F.size(tokens) >= size, grams).when(
        F.size(tokens) > 0, F.array(F.xxhash64(F.array_join(tokens, " ")))).otherwise(
        F.array().cast("array<bigint>")).alias("grams"))


def most_frequent(grams: DataFrame) -> np.ndarray:
    """The most frequent shingles, rarest first."""
    rows = grams.select(
        F.explode(F.array_distinct("grams")).alias("token")).groupBy("token").count().where(
        "count > 2").orderBy(F.desc("count"), "token").limit(COMMON).collect()
    return np.array([row["token"] for row in reversed(rows)], np.int64)


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """The most frequent shingles of a sample, rarest first."""
    share = SAMPLE / max(1, docs.count())
    return most_frequent(shingles(docs.where(unit_hash(F.col("doc_id")) < share), size))


def build_sets(grams: DataFrame, common: np.ndarray, starts: tuple[int, int] | None = None) -> DataFrame:
    """One set per document: doc_id, n, tokens in index order, and a hash of the set.

    With ``starts`` (whole and part of the similarity) only the tokens that are indexed
    stay, with a sketch of the whole set (bit i tells whether an odd number of tokens fall
    on i; the number of bits is a power of two) and a few sampled tokens, which similar
    sets are likely to share.
    """
    order = np.argsort(common)
    by_value = common[order]

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = []
            for grams in batch["grams"]:
                tokens = np.unique(np.asarray(grams, np.int64))
                content = int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), signed=True)
                if len(by_value) and len(tokens):
                    at = np.minimum(np.searchsorted(by_value, tokens), len(by_value) - 1)
                    rank = np.where(by_value[at] == tokens, order[at] + 1, 0)
                    tokens = tokens[np.argsort(rank, kind="stable")]
                kept = len(tokens)
                if starts:
                    kept += 1 + -len(tokens) * starts[0] // starts[1] + len(tokens) * SHARED // 100
                row = (len(tokens), tokens[:kept], content)
                if starts:
                    bits = max(64, 1 << (SKETCH_BITS * len(tokens) - 1).bit_length())
                    odd = np.bincount(tokens & (bits - 1), minlength=bits) & 1
                    row += (np.packbits(odd.astype(bool)).view(np.int64),
                            [tokens[np.argmin(tokens ^ order)] for order in ORDERS] if len(tokens) else [])
                sets.append(row)
            yield pd.DataFrame(sets, columns=names[1:]).assign(doc_id=batch["doc_id"])[names]

    schema = "doc_id bigint, n int, tokens array<bigint>, content bigint" + (
        ", sketch array<bigint>, sampled array<bigint>" if starts else "")
    names = ["doc_id", "n", "tokens", "content"] + (["sketch", "sampled"] if starts else [])
    return grams.mapInPandas(build, schema)


def only(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with one of the given ids (a column doc_id)."""
    return sets.join(sent_if_small(ids), "doc_id", "left_semi")


def may_link(sets: DataFrame, whole: int, part: int) -> DataFrame:
    """Ids (doc_id) of the sets that share enough of their first tokens with sets of other roots.

    Each common token of two linked sets that is allowed for makes their starts one token
    longer, so the starts of linked sets share at least as many tokens as were added for
    the smaller set, and one more.  Texts that have a few phrases in common by chance
    share less, and go before any two sets are paired.
    """
    needed = F.floor(F.ceil(F.col("n") * whole / part) * SHARED / 100).cast("int") + 1
    starts = sets.select("doc_id", "root", needed.alias("needed"), F.explode("tokens").alias("token"))

    def in_two_roots(entries: DataFrame) -> DataFrame:
        tokens = written(entries.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias(
            "high")).where("low < high").select("token"), "shared-tokens")
        return written(entries.join(sent_if_small(tokens), "token"), "shared-starts")

    entries, left = in_two_roots(starts), None
    while True:
        ids = written(entries.groupBy("doc_id").agg(F.count("*").alias("shared"), F.first("needed").alias(
            "needed")).where("shared >= needed").select("doc_id"), "promising-sets")
        before, left = left, ids.count()
        # Sets that are out take shared tokens from others.
        if not left or before and left > before / 2:
            return ids
        entries = in_two_roots(only(entries, ids))


def first_index(sets: DataFrame, whole: int, part: int) -> DataFrame:
    """Index entries of sets with a root: linked sets share one of their first tokens."""
    length = F.col("n") - F.ceil(F.col("n") * whole / part).cast("int") + 1
    starts = sets.select("doc_id", "n", "root", F.slice("tokens", F.lit(1), length).alias("start"))
    return starts.select("doc_id", "n", "root", "start", F.posexplode("start")).select(
        F.lit(-1).cast("long").alias("owner"), F.col("col").alias("token"), before("start").alias("before"),
        F.col("doc_id").alias("id"), "root", "n", F.col("n").alias("d"),
        (F.col("n") - F.col("pos")).alias("rest"))


def before(tokens: str) -> Column:
    """The token in front of the one at ``pos``; null for the first."""
    return F.when(F.col("pos") > 0, F.col(tokens)[F.col("pos") - 1])


def enough_left(a: str, b: str, whole: int, part: int) -> Column:
    """Whether two entries can still belong to linked sets.

    Sets whose differences from their pivot have sizes d and share s elements
    differ in d + d' - 2s shingles, and links allow (part - whole) / (part +
    whole) of both sizes.  At most ``rest`` elements can be shared from here on.
    """
    total = part + whole
    shared = F.least(f"{a}.rest", f"{b}.rest") * 2 * total
    needed = (F.col(f"{a}.d") + F.col(f"{b}.d")) * total - (
        F.col(f"{a}.n") + F.col(f"{b}.n")) * (part - whole)
    return shared >= needed


def skip_blocks(entries: DataFrame, whole: int, part: int) -> DataFrame:
    """Drop entries of long lists that no other entry of the list can be linked with.

    Entries with like sizes and positions form a block that stands for all of
    them with its most favourable values, so a list of any length is judged by
    comparing a few hundred blocks.
    """
    def step(name: str) -> Column:
        value = F.col(name)
        return F.when(value < 64, value).otherwise((F.log2(value) * 8).cast("int") + 64)

    keys = ["owner", "token", "d_step", "rest_step"]
    stepped = entries.withColumns({"d_step": step("d"), "rest_step": step("rest")})
    blocks = written(stepped.groupBy(*keys).agg(
        F.min("d").alias("d"), F.max("rest").alias("rest"), F.max("n").alias("n"),
        F.min("root").alias("low"), F.max("root").alias("high")), "blocks")
    # Entries of one root are in one component already.
    apart = F.least("a.low", "b.low") < F.greatest("a.high", "b.high")
    alive = blocks.alias("a").join(blocks.alias("b"), ["owner", "token"]).where(
        enough_left("a", "b", whole, part) & apart).select(
        "owner", "token", "a.d_step", "a.rest_step").distinct()
    return stepped.join(alive, keys, "left_semi").drop("d_step", "rest_step")


def differences(pairs: DataFrame, whole: int, part: int) -> DataFrame:
    """Compare sets with their pivots: (id, root, n, owner, d) and the entries of the difference.

    ``pairs`` has id, root, n, tokens, owner, owner_root, pivot_tokens.  A linked set gets
    the pivot's root, others keep theirs.  Shingles that the pivot lacks come first in
    the difference, those that only the pivot has last.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for n, ours, theirs in zip(batch["n"], batch["tokens"], batch["pivot_tokens"]):
                shared = np.isin(ours, theirs)
                difference = np.concatenate([ours[~shared], theirs[~np.isin(theirs, ours)]])
                both = int(shared.sum())
                linked = part * both >= whole * (len(ours) + len(theirs) - both)
                # A linked set differs in at most this many shingles.
                reach = n * (part - whole) // whole + 1
                found.append((linked, len(difference), difference[:reach]))
            compared = pd.DataFrame(found, columns=["near", "d", "tokens"])
            yield compared.assign(
                id=batch["id"], n=batch["n"], owner=batch["owner"],
                root=batch["root"].where(~compared["near"].astype(bool), batch["owner_root"]))[
                ["id", "root", "n", "owner", "near", "d", "tokens"]]

    return pairs.mapInPandas(
        compare, "id bigint, root bigint, n int, owner bigint, near boolean, d int, tokens array<bigint>")


def close_sketches(pairs: DataFrame, sketches: DataFrame, whole: int, part: int) -> DataFrame:
    """Drop pairs (a, b) whose sketches differ in more bits than linked sets differ in shingles.

    Each shingle that only one set has changes one bit, so no linked pair is lost.  The
    longer sketch is folded to the length of the shorter one.
    """
    length = F.least(F.size("x.sketch"), F.size("y.sketch"))

    def folded(sketch: str, at: Column) -> Column:
        return F.aggregate(F.sequence(at, F.size(sketch) - 1, length), F.lit(0).cast("long"),
                           lambda bits, i: bits.bitwiseXOR(F.col(sketch)[i]))

    apart = F.aggregate(F.sequence(F.lit(0), length - 1), F.lit(0), lambda sum_, i: sum_ + F.bit_count(
        folded("x.sketch", i).bitwiseXOR(folded("y.sketch", i))))
    return pairs.join(sketches.alias("x"), F.col("a") == F.col("x.doc_id")).join(
        sketches.alias("y"), F.col("b") == F.col("y.doc_id")).where(
        apart * (part + whole) <= (F.col("x.n") + F.col("y.n")) * (part - whole)).select("a", "b")


def linked_pairs(pairs: DataFrame, sets: DataFrame, whole: int, part: int) -> DataFrame:
    """Edges (a, b) with the components of all pairs whose whole sets are similar enough.

    Whole sets are large.  If there are many pairs, each set is first compared with one
    other, and then only in pairs that aren't in one component yet.
    """
    def similar(pairs: DataFrame) -> DataFrame:
        both = F.size(F.array_intersect("x.tokens", "y.tokens"))
        return written(pairs.join(sets.alias("x"), F.col("a") == F.col("x.doc_id")).join(
            sets.alias("y"), F.col("b") == F.col("y.doc_id")).where(
            both * (part + whole) >= (F.col("x.n") + F.col("y.n")) * whole).select("a", "b"), "links")

    if pairs.count() <= FEW_PAIRS:
        return similar(pairs)
    first = similar(pairs.groupBy("b").agg(F.min("a").alias("a")))
    roots = connected_components(first)
    apart = pairs.join(roots.select(F.col("id").alias("a"), F.col("root").alias("a_root")), "a", "left").join(
        roots.select(F.col("id").alias("b"), F.col("root").alias("b_root")), "b", "left").where(
        F.coalesce("a_root", "a") != F.coalesce("b_root", "b"))
    return first.unionByName(similar(apart.select("a", "b")))


def sampled_pairs(sets: DataFrame) -> DataFrame:
    """Each set with the smallest id among those that have a sampled shingle in common with it."""
    samples = sets.select(F.col("doc_id").alias("b"), F.posexplode("sampled").alias("order", "token"))
    first = samples.groupBy("order", "token").agg(F.min("b").alias("a"), F.max("b").alias("last"))
    return samples.join(first.where("a < last").drop("last"), ["order", "token"]).where(
        "a != b").select("a", "b").distinct()


def find_links(sets: DataFrame, whole: int, part: int, whole_sets: Callable[[DataFrame], DataFrame],
               direct: int | None = None) -> DataFrame:
    """Edges (a, b) with the components of all links between sets.

    ``sets`` hold the indexed tokens with sketches and samples, and ``whole_sets`` gives the
    whole sets of some ids.  ``direct`` replaces ``DIRECT``; the components are the same
    with any value.
    """
    direct = direct or DIRECT
    sketches = written(sets.select("doc_id", "n", "sketch").dropDuplicates(["doc_id"]), "sketches")

    def close(pairs: DataFrame) -> DataFrame:
        return written(close_sketches(written(pairs, "pairs"), sketches, whole, part), "close-pairs")

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))

    pairs = close(sampled_pairs(sets))
    edges = linked_pairs(pairs, written(whole_sets(ends(pairs).distinct()), "candidate-sets"), whole, part)
    roots = connected_components(edges)
    rooted = sets.join(roots, F.col("doc_id") == F.col("id"), "left").withColumn(
        "root", F.coalesce("root", "doc_id"))
    index = first_index(only(rooted, may_link(rooted, whole, part)), whole, part)
    slim, room = None, None
    while True:
        # Most shingles are in one set, or in one group of near copies, and go no further.
        lists = written(index.groupBy("owner", "token").agg(
            F.count("*").alias("length"), F.min("root").alias("low"), F.max("root").alias("high")).where(
            "low < high").drop("low", "high"), "shared-shingles")
        entries = written(index.join(lists, ["owner", "token"]), "index-lists")
        short = entries.where(F.col("length") <= direct).drop("length")
        long = written(skip_blocks(entries.where(F.col("length") > direct).drop("length"),
                                   whole, part), "long-lists")
        # Short lists give up to ``direct`` pairs for each entry.  Once long ones give no more than
        # that for the first index, they are cheaper than pivots, which may leave a list nearly
        # as long as before.
        room = room or direct * entries.count()
        if (long.groupBy("owner", "token").count().agg(
                F.sum(F.col("count") * F.col("count"))).first()[0] or 0) <= room:
            short, long = short.unionByName(long), long.limit(0)
        # Two sets that also share the shingle before this one meet in its list.
        pairs = close(short.alias("a").join(short.alias("b"), ["owner", "token"]).where(
            (F.col("a.id") < F.col("b.id")) & (F.col("a.root") != F.col("b.root"))
            & ~F.coalesce(F.col("a.before") == F.col("b.before"), F.lit(False))
            & enough_left("a", "b", whole, part)).select(
            F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())
        if not pairs.limit(1).count() and not long.limit(1).count():
            return edges
        if slim is None:  # most sets can't be linked with any other and are done
            slim = written(whole_sets(ends(pairs).unionByName(
                long.select(F.col("id").alias("doc_id"))).distinct()), "candidate-sets")
        edges = edges.unionByName(linked_pairs(pairs, slim, whole, part))

        # The set in most lists is close to most others: edits put rare shingles in front
        # of the shared ones, so an edited copy is in fewer lists than its original.
        lists = long.groupBy("owner", "id").agg(F.count("*").alias("lists"))
        pivots = long.join(lists, ["owner", "id"]).groupBy("owner", "token").agg(
            F.max_by(F.struct("id", "root"), F.struct("lists", -F.col("id"))).alias("pivot"))
        members = long.join(pivots, ["owner", "token"]).where("id != pivot.id").groupBy(
            "id", F.col("pivot.id").alias("pivot")).agg(
            F.min("root").alias("root"), F.min("pivot.root").alias("owner_root"))
        if not members.limit(1).count():
            return edges
        compared = written(differences(members.join(
            slim.alias("x"), F.col("id") == F.col("x.doc_id")).join(
            slim.alias("y"), F.col("pivot") == F.col("y.doc_id")).select(
            "id", "root", "x.n", "x.tokens", F.col("pivot").alias("owner"), "owner_root",
            F.col("y.tokens").alias("pivot_tokens")), whole, part), "differences")
        edges = edges.unionByName(compared.where("near").select(
            F.col("owner").alias("a"), F.col("id").alias("b")))
        index = compared.select("id", "root", "n", "owner", "d", "tokens", F.posexplode("tokens")).select(
            "owner", F.col("col").alias("token"), before("tokens").alias("before"), "id", "root", "n", "d",
            (F.col("d") - F.col("pos")).alias("rest"))


def join_documents(docs: DataFrame, size: int = WORDS, whole: int = WHOLE, part: int = PART,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose word n-gram sets are similar: doc_id, n_shingles, component_id.

    Two documents link when ``part`` times the shingles they share is at least
    ``whole`` times the shingles of both; component_id is the smallest doc_id
    reachable over links.  The result is exact.  A text under ``size`` words is
    one shingle; null texts and texts without words have none and link with
    nothing.  Repeated rows have the same component.  Rows without an id link with
    nothing but equal texts.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.col(text_column).alias("text"))
    common = common_shingles(texts, size)
    sets = written(build_sets(shingles(texts, size), common, (whole, part)), "indexed-shingles")

    # Documents with the same set are one node.
    nodes = written(sets.where("n > 0").groupBy("content").agg(F.min("doc_id").alias("first")).withColumn(
        "node", F.monotonically_increasing_id()), "different-sets")
    firsts = sets.join(nodes, "content").where("doc_id = first").select(
        F.col("node").alias("doc_id"), "n", "tokens", "sketch", "sampled")

    def whole_sets(ids: DataFrame) -> DataFrame:
        """Most sets share nothing with others, so the few that do are made again from their texts."""
        wanted = written(nodes.join(ids.select(F.col("doc_id").alias("node")), "node", "left_semi"), "wanted-sets")
        made = build_sets(shingles(only(texts, wanted.select(F.col("first").alias("doc_id"))), size), common)
        return made.join(sent_if_small(wanted), "content").select(F.col("node").alias("doc_id"), "n", "tokens")

    roots = connected_components(find_links(firsts, whole, part, whole_sets))
    placed = nodes.join(roots, F.col("node") == F.col("id"), "left").select(
        "content", "first", F.coalesce("root", "node").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return sets.join(placed.join(smallest, "root").select("content", "component_id"), "content", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("component_id", "doc_id")).otherwise(
            F.col("doc_id")).alias("component_id"))
