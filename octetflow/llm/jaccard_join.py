"""Near-duplicate documents by an exact n-gram Jaccard join, split between light and heavy sets.

Each text is the set of its word shingles. Two texts are linked when their sets' Jaccard
similarity reaches a threshold, and a component holds all texts that links connect.

* Equal sets are one node from the start.
* Light sets, the small ones, list all their subsets of the sizes that a partner must share. Linked light sets have one of them in common.
* Heavy sets look through inverted lists. Of a set of n shingles only the rarest few need a list, since
  linked sets cannot differ in all of them. Shingles that one text alone has never make a list.
* Where light ends and heavy begins follows from what either way would cost on these texts.

Sets that meet are first compared by a 512-bit mark, which shows how much they differ at least, and then exactly. In a long list all sets are first compared with one of
them, and only those that are still apart afterwards with each other; so a group of copies costs
about as many comparisons as it has members.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.llm.corpus_counts import FREE, Totals, in_blocks, with_totals
from octetflow.llm.storage import stored, table
from octetflow.llm.words import mixed, ngram_keys, word_keys

#: No set larger than this is treated as light, whatever the cost.
LIGHTEST_LIMIT = 24
#: Rounds in which every list is compared with one of its sets only.
LEADER_ROUNDS = 2


#: Columns of a set's mark: bit i tells whether the set has an odd number of shingles whose key falls on i.
MARKS = [f"mark{k}" for k in range(8)]


def _marks(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Eight 64-bit words for every set."""
    places = np.repeat(np.arange(len(sizes)), sizes) * 512 + (keys >> np.uint64(55)).astype(np.int64)
    odd = np.bincount(places, minlength=512 * len(sizes)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, 8)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sizes and marks of two sets leave room for a link.

    Every bit in which the marks differ stands for a shingle that only one of the sets has, and linked sets of n and m
    shingles have at most (100 - percent) / (100 + percent) * (n + m) of these.
    """
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    apart = sum((F.bit_count(F.col(f"{a}.{mark}").bitwiseXOR(F.col(f"{b}.{mark}"))) for mark in MARKS), F.lit(0))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * apart <= (100 - percent) * (n + m))


def shingle_sets(texts: pa.Table, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, text by text in order of key, and how many each has.

    A text with fewer words than a shingle takes is one shingle of all its words.
    """
    words, counts = word_keys(texts["text"])
    keys, sizes = ngram_keys(words, counts, words_each)
    rows = np.repeat(np.arange(len(counts)), sizes)
    for n in range(1, words_each):
        short = np.flatnonzero(counts == n)
        first = (np.cumsum(counts) - counts)[short]
        whole = ngram_keys(words[(first[:, None] + np.arange(n)).ravel()], np.full(len(short), n), n)[0]
        keys, rows = np.concatenate([keys, mixed(whole + np.uint64(n))]), np.concatenate([rows, short])
    keys = keys & ~FREE
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return keys[new], np.bincount(rows[new], minlength=len(counts))


def least_shared(a: int, b: int, percent: int) -> int:
    """How many shingles sets of ``a`` and ``b`` have in common at least when they are linked."""
    return -(-percent * (a + b) // (100 + percent))


def subset_sizes(n: int, percent: int) -> list[int]:
    """The sizes of common subsets that partners of a set of ``n`` may call for."""
    partners = range(-(-percent * n // 100), 100 * n // percent + 1)
    return sorted({least_shared(n, m, percent) for m in partners if least_shared(n, m, percent) <= min(n, m)})


def listed(n: int, percent: int) -> int:
    """How many of a set's rarest shingles need an inverted list."""
    return n - -(-percent * n // 100) + 1


def _sets(documents: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Per text: n_shingles, ``node`` (equal for equal sets) and, if it can have a partner, ``shared``.

    ``shared`` holds the shingles that occur in other texts too, rarest first.
    """

    def keys_of(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, _ = shingle_sets(block, words_each)
        return keys, np.ones(len(keys), dtype=bool)

    def use(block: pa.Table, totals: Totals) -> pa.Table:
        keys, sizes = shingle_sets(block, words_each)
        found = totals.of(keys)
        ends = np.cumsum(sizes)
        nodes = np.zeros(len(sizes), dtype=np.uint64)
        full = np.flatnonzero(sizes)
        if len(full):
            nodes[full] = np.add.reduceat(mixed(keys), (ends - sizes)[full])
        shared, scans = [], []
        for end, size in zip(ends.tolist(), sizes.tolist()):
            own, often = keys[end - size : end], found[end - size : end]
            twice = often > 1
            if not size or 100 * int(twice.sum()) < percent * size:
                shared.append(None)
                scans.append(0)
                continue
            order = np.lexsort((own[twice], often[twice]))
            shared.append(own[twice][order].tobytes())
            # Shingles that nobody else has come first in a set's order and need no list.
            scans.append(int(often[twice][order][: max(0, listed(size, percent) - int((~twice).sum()))].sum()))
        return pa.table(
            {
                "id": block["id"],
                "n_shingles": pa.array(sizes, pa.int64()),
                "node": pa.array(mixed(nodes + sizes.astype(np.uint64)).view(np.int64)),
                "shared": pa.array(shared, pa.binary()),
                "scan": pa.array(scans, pa.int64()),
            }
            | {mark: own for mark, own in zip(MARKS, _marks(keys, sizes).T.copy())}
        )

    id_type = documents.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_shingles long, node long, shared binary, scan long, " + ", ".join(f"{mark} long" for mark in MARKS)
    return stored(with_totals(in_blocks(documents), keys_of, use, schema, exact=False), "shingle-sets")


def light_limit(nodes: DataFrame, percent: int) -> int:
    """The largest size that is cheaper as subsets than as scans of inverted lists, over all sets up to it."""
    small = nodes.where(F.col("n_shingles") <= LIGHTEST_LIMIT).groupBy("n_shingles").agg(F.count(F.lit(1)).alias("sets"), F.sum("scan").alias("scan"))
    costs = {row["n_shingles"]: (row["sets"], row["scan"]) for row in small.collect()}
    best, balance, limit = 0, 0, 0
    for n in range(1, LIGHTEST_LIMIT + 1):
        sets, scan = costs.get(n, (0, 0))
        balance += sets * sum(math.comb(n, c) for c in subset_sizes(n, percent)) - scan
        if balance <= best:
            best, limit = balance, n
    return limit


def _meeting_keys(nodes: DataFrame, percent: int, limit: int) -> DataFrame:
    """(key, node) rows such that any two linked nodes have a key in common."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for node, n, shared in zip(*(batch.column(k).to_pylist() for k in range(3))):
                own = np.frombuffer(shared, np.uint64)
                parts = []
                if n <= limit:
                    ordered = np.sort(own)
                    for size in subset_sizes(n, percent):
                        chosen = np.array(list(itertools.combinations(ordered, size)), dtype=np.uint64).reshape(-1, size)
                        parts.append(mixed(mixed(chosen).sum(axis=1, dtype=np.uint64) + np.uint64(size)))
                if 100 * n >= percent * (limit + 1):
                    parts.append(own[: max(0, listed(n, percent) - (n - len(own)))])
                keys += parts
                owners += [np.full(sum(map(len, parts)), node, dtype=np.int64)]
                if len(owners) == 2000:
                    yield batch_of(keys, owners)
                    keys, owners = [], []
            if owners:
                yield batch_of(keys, owners)

    def batch_of(keys: list[np.ndarray], owners: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([*keys, np.empty(0, np.uint64)]).view(np.int64)), pa.array(np.concatenate(owners))], ["key", "node"])

    rows = nodes.select("node", "n_shingles", "shared").mapInArrow(emit, "key long, node long")
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("key")
    return rows.join(shared, "key")


def _linked(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, compared shingle by shingle."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, others, left, right = (batch.column(k) for k in range(2, 6))
            keep = []
            for n, m, x, y in zip(sizes.to_pylist(), others.to_pylist(), left, right):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (n + m - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    own = F.struct("n_shingles", *MARKS)
    sets = nodes.select("node", "n_shingles", "shared")
    near = (
        pairs.join(nodes.select(F.col("node").alias("a"), own.alias("p")), "a")
        .join(nodes.select(F.col("node").alias("b"), own.alias("q")), "b")
        .where(_may_link("p", "q", percent))
        .select("a", "b", F.col("p.n_shingles").alias("n"), F.col("q.n_shingles").alias("m"))
    )
    both = near.join(sets.select(F.col("node").alias("a"), F.col("shared").alias("x")), "a").join(sets.select(F.col("node").alias("b"), F.col("shared").alias("y")), "b")
    return both.select("a", "b", "n", "m", "x", "y").mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; a component is named by its smallest node.

    Links are moved towards smaller nodes, in turn from the larger and the smaller neighbours of
    every node, until each node is linked to its component's smallest alone.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        larger = stored(larger, "links-larger")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").unionByName(least.select("a", F.col("least").alias("b")))
        smaller = stored(smaller.distinct(), "links-smaller")
        if _same(links, smaller):
            return smaller.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                smaller.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        links = smaller


def _same(a: DataFrame, b: DataFrame) -> bool:
    def digest(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    return digest(a) == digest(b)


def _connect(nodes: DataFrame, percent: int) -> DataFrame:
    """(node, component) for all nodes that links connect."""
    lists = stored(_meeting_keys(nodes, percent, light_limit(nodes, percent)), "meeting-keys")
    found = None
    for turn in range(LEADER_ROUNDS + 1):
        joined = components(found) if found is not None else None
        placed = lists if joined is None else lists.join(joined, "node", "left")
        placed = placed.withColumn("component", F.coalesce("component", "node") if joined is not None else F.col("node"))
        rank = F.struct(F.xxhash64("node", F.lit(turn)), "node", "component")
        apart = placed.groupBy("key").agg(F.min(rank).alias("leader"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        met = placed.join(apart.select("key", "leader"), "key")
        if turn < LEADER_ROUNDS:
            pairs = met.select(F.col("node").alias("a"), F.col("leader.node").alias("b"), "component", F.col("leader.component").alias("other"))
        else:
            # What is not in its list's leading component is compared with all others in the list.
            # Each set brings its lists along, so that two sets meet in the first one they share and in no other.
            own = met.groupBy("node").agg(F.collect_list("key").alias("keys")).join(nodes.select("node", "n_shingles", *MARKS), "node")
            met = met.join(own.select("node", F.struct("n_shingles", "keys", *MARKS).alias("own")), "node")
            outside = met.where(F.col("component") != F.col("leader.component")).select("key", F.col("node").alias("a"), "component", F.col("own").alias("p"))
            others = met.select(F.col("key").alias("at"), F.col("node").alias("b"), F.col("component").alias("other"), F.col("own").alias("q"))
            first = F.array_min(F.array_intersect("p.keys", "q.keys")) == F.col("key")
            pairs = outside.join(others, (F.col("key") == F.col("at")) & (F.col("component") != F.col("other")) & _may_link("p", "q", percent) & first)
        pairs = pairs.where("component <> other").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        new = stored(_linked(stored(pairs, "pairs"), nodes, percent), "similar-pairs")
        found = new if found is None else found.unionByName(new)
    return components(found)


def near_duplicates(
    documents: DataFrame, words_each: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: the id, ``n_shingles`` and ``component_id``, the smallest id that links reach from it, itself included.

    Two texts are linked when at least ``percent`` of the shingles of ``words_each`` words that either has are in
    both. Texts without a word (NULL, empty, blank) link with nothing. Words are split at ASCII white
    space, with A to Z in lower case. Ids may repeat; a row without an id gets a component only from others.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sets = _sets(texts, words_each, percent)
    nodes = sets.where(F.col("shared").isNotNull()).groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), *(F.first(c).alias(c) for c in ["shared", "scan", *MARKS]))
    joined = _connect(stored(nodes, "nodes"), percent)
    placed = sets.select("id", "n_shingles", "node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = placed.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    first = F.when(F.col("n_shingles") > 0, F.coalesce("first", "id")).otherwise(F.col("id"))
    return placed.join(firsts, "component", "left").select(F.col("id").alias(id_column), "n_shingles", first.alias("component_id"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of every group of near-duplicates: that with the smallest ``doc_id``.

    A row without an id stays only where no row of its group has one. Of rows with equal id and text any one stays.
    All rows without a word (NULL, empty, blank) stay.
    """
    row = F.array(F.col("doc_id").isNull().cast("long"), F.col("doc_id").cast("long"), F.xxhash64("text"))
    found = stored(near_duplicates(documents.select(row.alias("row"), "text"), id_column="row"), "copies")
    copies = found.where("row <> component_id").select(F.col("row").alias("copy")).distinct()
    repeated = found.where("n_shingles > 0").groupBy(F.col("row").alias("again")).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("again")
    kept = documents.join(copies, row == copies["copy"], "left_anti")
    once = kept.join(repeated, row == repeated["again"], "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, row == repeated["again"], "left_anti").unionByName(once)


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), words_each=4, percent=85)
