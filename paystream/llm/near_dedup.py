"""Near-duplicate texts: an exact Jaccard join on word shingles with several global orders.

Two texts are linked when their sets of distinct five-word shingles have a Jaccard
similarity of at least 0.8.  If all shingles of the corpus are put into one global
order, two linked sets must share a shingle among the first fifth (plus one) of each:
the prefix.  That holds for every order, so a pair must pass under all of them.

* The first order puts shingles that many documents share last.  Passages copied
  into many texts then lie outside the prefixes, and few unrelated texts meet.
  Two linked sets even share a number of prefix shingles that follows from their sizes,
  which rules out nearly all other pairs before any set is moved.
* The other orders are random.  A pair found through the first order must also share a
  prefix shingle under each of them before its sets are compared in full.

Equal sets count as one node.  Every set first meets the most central set that it shares
a prefix shingle with, which joins most of a cluster of near copies at once.  All other
candidates are compared in blocks: sets with the same centre form a group, a set visits
each group that holds one of its prefix shingles, and a task compares a few hundred
visitors with a few hundred members, leaving out pairs that are connected already.  No
other pair is skipped, so the components are exact, and pairs never become rows unless
they are links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm.common import collect_bitmap, in_bitmap, join_groups, power_of_two, read_table, slices, staged, text_bytes
from paystream.llm.components import connected_components
from paystream.llm.wordhash import mix, shingle_sets

#: Linked when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 80

#: A shingle in so many documents of one block of text is reported as common.
COMMON_IN_BLOCK = 2
#: The most common shingles that the first order puts last (4 MB to broadcast).
MOST_COMMON = 1 << 18
#: Bits of the broadcast filters (16 MB at most).
MOST_CELLS = 1 << 27
RANDOM_ORDERS = (11, 13)
#: Sets on each side of one block of comparisons.
BLOCK_SETS = 256


def prefix_length(n: int) -> int:
    """How many first shingles of a set of ``n`` must hold one that any linked set shares."""
    return n - -(-SIMILARITY * n // 100) + 1


class ShingleSet:
    """A sorted set of shingle hashes with its prefixes under the random orders."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        n = prefix_length(len(tokens))
        self.prefixes = []
        for order in RANDOM_ORDERS:
            keys = mix(tokens ^ np.uint64(order))
            self.prefixes.append(np.sort(keys if n >= len(keys) else np.partition(keys, n - 1)[:n]))

    def linked(self, other: ShingleSet) -> bool:
        """Whether the two sets are similar enough."""
        a, b = len(self.tokens), len(other.tokens)
        if 100 * min(a, b) < SIMILARITY * max(a, b):
            return False
        if not all(_shared(x, y) for x, y in zip(self.prefixes, other.prefixes, strict=True)):
            return False
        shared = _shared(self.tokens, other.tokens)
        return 100 * shared >= SIMILARITY * (a + b - shared)


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """The number of values that two sorted arrays of distinct values share."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def _set_id(tokens: np.ndarray) -> int:
    """A signed 64-bit name of a set."""
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


class _FirstOrder:
    """Sort keys of shingles: common ones last, by how common they are, the rest by hash."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray) -> None:
        by_token = np.argsort(tokens)
        self.tokens = tokens[by_token]
        self.levels = np.minimum(np.log2(counts[by_token].astype(np.float64)).astype(np.uint64), np.uint64(31))

    def prefix(self, tokens: np.ndarray) -> np.ndarray:
        keys = tokens >> np.uint64(5)
        if len(self.tokens):
            at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
            keys |= np.where(self.tokens[at] == tokens, self.levels[at], np.uint64(0)) << np.uint64(59)
        n = prefix_length(len(keys))
        return keys if n >= len(keys) else np.partition(keys, n - 1)[:n]


def _texts(docs: DataFrame, text: str) -> DataFrame:
    return docs.select(F.col(text).alias("text"))


def _describe(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(id, n_shingles, set_id) of every row; one row of each block also carries the block's common shingles."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            sets = list(shingle_sets(text_bytes(batch.column("text"))))
            ids = [_set_id(s) if len(s) else None for s in sets]
            distinct = {i: s for i, s in zip(ids, sets, strict=True) if i is not None}
            tokens, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *distinct.values()]), return_counts=True)
            often = counts >= COMMON_IN_BLOCK
            common = [None] * len(sets)
            common[0] = [
                {"token": t, "count": c} for t, c in zip(tokens[often].view(np.int64).tolist(), counts[often].tolist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(ids, pa.int64()),
                    pa.array(common, pa.list_(pa.struct([("token", pa.int64()), ("count", pa.int64())]))),
                ],
                names=["id", "n_shingles", "set_id", "common"],
            )

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_shingles long, set_id long, common array<struct<token: long, count: long>>"
    return staged(rows.mapInArrow(describe, schema), "shingle-sets")


def _first_order(described: DataFrame) -> _FirstOrder:
    counts = described.select(F.inline("common")).groupBy("token").agg(F.sum("count").alias("count"))
    most = counts.orderBy(F.desc("count"), "token").limit(MOST_COMMON).toArrow()
    tokens = most.column("token").to_numpy().view(np.uint64)
    return _FirstOrder(tokens, most.column("count").to_numpy())


def _prefix_rows(docs: DataFrame, text: str, order: object, wanted: object = None) -> DataFrame:
    """(token, set_id, n) for the prefix of each distinct set of a task; ``wanted`` is a filter on tokens."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text"):
            rows = []
            for found in shingle_sets(text_bytes(batch.column("text"))):
                name = _set_id(found)
                if len(found) and name not in seen:
                    seen.add(name)
                    first = order.value.prefix(found)
                    if wanted is not None:
                        first = first[in_bitmap(wanted.value, first)]
                    rows.append((first.view(np.int64), np.full(len(first), name), np.full(len(first), len(found))))
            if rows:
                columns = [pa.array(np.concatenate(column)) for column in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["token", "set_id", "n"])

    return _texts(docs, text).mapInArrow(emit, "token long, set_id long, n long")


def _cell(column: str, cells: int) -> Column:
    """An unsigned 64-bit value modulo a power of two."""
    return F.col(column).bitwiseAND(F.lit(cells - 1))


def _postings(docs: DataFrame, text: str, order: object, nodes: int) -> DataFrame:
    """(token, set_id, n, sets) for the prefix tokens that ``sets`` >= 2 different sets share."""
    ends = _prefix_rows(docs, text, order).groupBy("token").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
    cells = power_of_two(1024 * nodes, 1 << 15, MOST_CELLS)
    repeated = collect_bitmap(ends.where("low < high").select(_cell("token", cells).alias("cell")), "cell", cells)
    wanted = docs.sparkSession.sparkContext.broadcast(repeated)
    rows = staged(_prefix_rows(docs, text, order, wanted).distinct(), "postings")
    lists = staged(rows.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "lists")
    return staged(join_groups(rows, lists, "token", "sets", rows.count()), "postings")


def _least_shared(n: Column, other: Column) -> Column:
    """How many prefix tokens two linked sets of these sizes share at least.

    Take the set whose prefix ends first in the common order.  The tokens it shares with
    the other are those in both prefixes and, at most, all tokens after its prefix.
    """
    overlap = F.ceil((n + other) * SIMILARITY / (100 + SIMILARITY))
    after = F.ceil(F.greatest(n, other) * SIMILARITY / 100) - 1
    return F.greatest(overlap - after, F.lit(1))


def _least_shared_in_range(n: Column, least: Column, most: Column) -> Column:
    """A number that no :func:`_least_shared` of ``n`` and a size between the two falls below.

    Without its rounding the bound rises up to size n and falls after it, so it is smallest
    at one end of the range, and rounding takes less than 1 off in between.
    """

    def smooth(other: Column) -> Column:
        return (n + other) * SIMILARITY / (100 + SIMILARITY) - F.greatest(n, other) * SIMILARITY / 100 + 1

    return F.greatest(F.floor(F.least(smooth(least), smooth(most))), F.lit(1))


def _sizes_fit(n: Column, least: Column, most: Column) -> Column:
    """Whether a set of size n can be linked to one with a size between the two."""
    return (n * 100 >= least * SIMILARITY) & (most * 100 >= n * SIMILARITY)


def _centres(postings: DataFrame) -> DataFrame:
    """(a, b): for each set the most central set that it meets, if their prefixes allow a link.

    A set is central when its prefix tokens are shared by many others.  The text that
    near copies derive from has no tokens of its own, so it is the centre of its cluster.
    """
    total = postings.count()
    central = postings.groupBy("set_id").agg(F.sum("sets").alias("weight"))
    weighed = postings.join(central, "set_id")
    centres = weighed.groupBy("token", "sets").agg(F.max(F.struct("weight", "set_id", "n")).alias("centre"))
    near = join_groups(postings.drop("sets"), staged(centres, "centres"), "token", "sets", total)
    best = near.where("set_id <> centre.set_id").groupBy("set_id", "n").agg(F.max("centre").alias("centre"))
    best = best.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("centre.set_id").alias("b"), F.col("centre.n").alias("n_b"))
    best = best.where(_sizes_fit(F.col("n_a"), F.col("n_b"), F.col("n_b")))
    of_a = postings.select("token", F.col("set_id").alias("a"))
    of_b = postings.select("token", F.col("set_id").alias("b"))
    shared = best.join(of_a, "a").join(of_b, ["b", "token"]).groupBy("a", "b", "n_a", "n_b").count()
    return staged(shared.where(F.col("count") >= _least_shared(F.col("n_a"), F.col("n_b"))).select("a", "b"), "centres")


def _visits(postings: DataFrame, centres: DataFrame) -> DataFrame:
    """(home, set_id, at_home, guests, members): which sets must be compared with the members of which group.

    Sets with the same centre form a group.  Two linked sets share prefix tokens, so the
    one whose group comes first visits the group of the other.
    """
    centre = centres.select(F.col("a").alias("set_id"), F.col("b").alias("centre"))
    known = postings.join(centre, "set_id", "left").select("token", "set_id", "n", F.coalesce("centre", "set_id").alias("own"))
    known = staged(known, "groups")
    homes = known.groupBy("token", F.col("own").alias("home")).agg(F.min("n").alias("least"), F.max("n").alias("most"))
    met = known.join(homes, "token").where((F.col("own") <= F.col("home")) & _sizes_fit(F.col("n"), F.col("least"), F.col("most")))
    visits = met.groupBy("home", "set_id", "n", "own").agg(
        F.count(F.lit(1)).alias("shared"), F.min("least").alias("least"), F.max("most").alias("most")
    )
    enough = _least_shared_in_range(F.col("n"), F.col("least"), F.col("most"))
    at_home = F.col("own") == F.col("home")
    visits = staged(visits.where(at_home | (F.col("shared") >= enough)).select("home", "set_id", at_home.alias("at_home")), "visits")
    count = visits.groupBy("home").agg(F.count(F.lit(1)).alias("guests"), F.count_if("at_home").alias("members"))
    return staged(join_groups(visits, staged(count.where("guests > 1"), "homes"), "home", "guests", visits.count()), "visits")


def _sets_of(docs: DataFrame, text: str, ids: DataFrame, nodes: int) -> DataFrame:
    """(set_id, tokens) of the sets named in ``ids``, and perhaps a few more."""
    cells = power_of_two(64 * nodes, 1 << 15, MOST_CELLS)
    wanted = docs.sparkSession.sparkContext.broadcast(
        collect_bitmap(ids.select(_cell("set_id", cells).alias("cell")), "cell", cells)
    )

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text"):
            found = [s for s in shingle_sets(text_bytes(batch.column("text"))) if len(s)]
            names = np.array([_set_id(s) for s in found], dtype=np.int64)
            rows = {}
            for n in np.flatnonzero(in_bitmap(wanted.value, names.view(np.uint64))).tolist():
                if (name := int(names[n])) not in seen:
                    seen.add(name)
                    rows[name] = found[n].tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(rows), pa.int64()), pa.array(list(rows.values()), pa.binary())], names=["set_id", "tokens"]
            )

    found = _texts(docs, text).mapInArrow(emit, "set_id long, tokens binary")
    return staged(found.groupBy("set_id").agg(F.first("tokens").alias("tokens")), "sets")


def _sets_in(column: pa.Array | pa.ChunkedArray) -> Iterator[ShingleSet]:
    return (ShingleSet(np.frombuffer(value.as_buffer(), np.uint64)) for value in column)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(_sets_in(batch.column("left")), _sets_in(batch.column("right")), strict=True)
            keep = [x.linked(y) for x, y in both]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("right"))
    return staged(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"), "links")


def _compare_block(block: pa.Table) -> pa.Table:
    """Links between a block's guests and hosts that are not connected yet; one link to each component is enough."""
    members = block.filter(pc.invert(block.column("is_guest")))
    visitors = block.filter(block.column("is_guest"))
    found_a, found_b = [], []
    hosts = list(
        zip(members.column("set_id").to_pylist(), members.column("component").to_pylist(), _sets_in(members.column("tokens")), strict=True)
    )
    guests = zip(
        visitors.column("set_id").to_pylist(),
        visitors.column("component").to_pylist(),
        visitors.column("at_home").to_pylist(),
        _sets_in(visitors.column("tokens")),
        strict=True,
    )
    for a, component, at_home, tokens in guests:
        joined = {component}
        for b, other, hosted in hosts:
            if other not in joined and not (at_home and a > b) and tokens.linked(hosted):
                joined.add(other)
                found_a.append(a)
                found_b.append(b)
    return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})


def _links_in_groups(visits: DataFrame, joined: DataFrame, sets: DataFrame) -> DataFrame:
    """All remaining links, found by comparing blocks of visitors with blocks of a group's members."""
    component = joined.withColumnRenamed("node", "set_id")
    placed = visits.join(sets, "set_id").join(component, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    down, across = F.ceil(F.col("guests") / BLOCK_SETS), F.ceil(F.col("members") / BLOCK_SETS)
    own_row, own_column = F.pmod(F.hash("set_id"), down), F.pmod(F.hash("set_id"), across)
    all_rows, all_columns = (F.sequence(F.lit(0).cast("long"), n - 1) for n in (down, across))
    # A member is a host in each row of blocks, and everyone is a guest in each column.
    as_guest = F.transform(all_columns, lambda j: F.struct(own_row.alias("i"), j.alias("j"), F.lit(True).alias("is_guest")))
    as_host = F.transform(all_rows, lambda i: F.struct(i.alias("i"), own_column.alias("j"), F.lit(False).alias("is_guest")))
    places = F.when(F.col("at_home"), F.concat(as_guest, as_host)).otherwise(as_guest)
    blocks = placed.select("home", "set_id", "at_home", "component", "tokens", F.inline(places))
    return staged(blocks.groupBy("home", "i", "j").applyInArrow(_compare_block, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The component of near duplicates that every document belongs to.

    Returns one row per input row: the key, ``n_shingles`` (size of its shingle set)
    and ``component_id`` (smallest key reachable over links, its own included).
    A-Z count as a-z.  A text with fewer than five words has its whole word sequence
    as one shingle.  A null text, or one without words, has an empty set and stands
    alone.  Rows with equal sets share a component; a row with a null key takes part
    and gets its component's smallest key, if there is one.  Other columns are not read.
    """
    spark = docs.sparkSession
    described = _describe(docs, key, text)
    rows = described.drop("common")
    nodes = staged(
        rows.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.count(F.lit(1)).alias("copies")),
        "nodes",
    )
    count = nodes.count()
    order = spark.sparkContext.broadcast(_first_order(described))
    postings = _postings(docs, text, order, count)
    centres = _centres(postings)
    visits = _visits(postings, centres)
    compared = visits.select("set_id").union(centres.select("a")).union(centres.select("b"))
    sets = _sets_of(docs, text, compared, count)
    stars = _verified(centres, sets)
    others = _links_in_groups(visits, connected_components(stars), sets)
    joined = connected_components(stars.unionByName(others)).withColumnRenamed("node", "set_id")
    whole = nodes.join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    whole = staged(whole.select("set_id", "first_id", "copies", "component"), "nodes")
    smallest = whole.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("sets"))
    named = staged(join_groups(whole, staged(smallest, "components"), "component", "sets", count), "nodes")
    grouped = join_groups(rows.where("set_id is not null"), named, "set_id", "copies", rows.count())
    out = grouped.select("id", "n_shingles", "component_id").unionByName(
        rows.where("set_id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    )
    return out.withColumnRenamed("id", key)


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row of each component of near duplicates, all columns unchanged.

    The row with the smallest key stays.  Rows that repeat a key are told apart by their
    text; rows equal in both stay together, so remove exact copies first.
    """
    name = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    found = near_duplicates(docs.select(name.alias("name"), F.col(text).alias("text")), "name", "text")
    dropped = found.where("name <> component_id").select("name.*")
    same = docs[key].eqNullSafe(dropped["key"]) & (F.xxhash64(docs[text]) == dropped["hash"])
    return docs.join(dropped, same, "left_anti")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of near-duplicate texts over all ``documents``."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
