"""Benchmark decontamination: find documents that hold an item of a test set, word for word or nearly.

Every run of words as long as an item gets a 64-bit SimHash over its five-word shingles, from
running sums, so each run costs the same however long it is. An index over three blocks of the
fingerprint knows for every value of a block how many bits it lies from the nearest item. These
three distances never add up to more than the distance of the whole, so the index finds every
run within ``RADIUS`` bits of an item. A changed word in the middle of an item lies in all its long runs and
may move more bits than that, so items are also looked for by runs short enough that one of them is unchanged
and has the very same fingerprint. What is found is then compared with the whole item by the exact weighted
Jaccard similarity of shingles.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.llm.storage import table
from octetflow.llm.words import ngram_keys, row_groups, word_keys

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 10
#: Widths of the fingerprint's blocks, in bits.
BLOCKS = (22, 21, 21)
#: Lengths of runs grow by this factor. An item is looked for by all its runs of the longest length of which it
#: holds ``STRIDE``: then one of them starts wherever runs of a document do, at every ``STRIDE``-th word.
GROWTH, SHORTEST, LONGEST, STRIDE = 1.3, 8, 250, 4
#: Benchmark items that one pass over the documents looks for.
ITEMS_PER_PASS = 5_000
#: Words worked on at once, so that bit counts stay in the processor's cache.
WORDS_AT_ONCE = 1 << 15


def run_lengths() -> list[int]:
    lengths = [SHORTEST]
    while lengths[-1] < LONGEST:
        lengths.append(min(LONGEST, max(lengths[-1] + 1, int(lengths[-1] * GROWTH))))
    return [SHINGLE_WORDS, *lengths]


def unchanged_words(words: int) -> int:
    """The least number of words in a row that an item of ``words`` words shares with an equally long run that matches it.

    At ``SIMILARITY`` 0.8 the run lacks at most a ninth of the item's shingles. Each place where it
    departs from the item costs at least ``SHINGLE_WORDS - 1`` of them, so there are few such places.
    """
    shingles = words - SHINGLE_WORDS + 1
    lacking = int(shingles * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9)
    parts = lacking // (SHINGLE_WORDS - 1) + 1
    return -(-(shingles - lacking) // parts) + SHINGLE_WORDS - 1


def bit_sums(shingles: np.ndarray) -> np.ndarray:
    """Running counts, modulo 256, of the shingles that have each bit; a row more than there are shingles."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(shingles) + 1, 64), dtype=np.uint8)
    np.cumsum(bits, axis=0, dtype=np.uint8, out=sums[1:])
    return sums


def stride(words: int) -> int:
    return STRIDE if words >= SHORTEST else 1


def fingerprints(sums: np.ndarray, words: int, step: int = 1) -> np.ndarray:
    """The SimHash of runs of ``words`` words, one at every ``step``-th word: the bits that most of a run's shingles have."""
    shingles = words - SHINGLE_WORDS + 1
    if len(sums) <= shingles:
        return np.empty(0, np.uint64)
    return np.packbits(sums[shingles::step] - sums[:-shingles:step] > shingles // 2, axis=1).view(np.uint64).ravel()


class ItemIndex:
    """Items' runs by length, and for each block of bits the values that lie near one of them."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = pa.array([text for _, text in items], pa.string())
        words, counts = word_keys(texts)
        self.ids, self.lengths = [i for i, _ in items], counts.tolist()
        self.shingles: list[Counter] = []
        runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        short: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        sizes = run_lengths()
        for item, own in enumerate(np.split(words, np.cumsum(counts)[:-1])):
            keys, _ = ngram_keys(own, np.array([len(own)]), SHINGLE_WORDS)
            self.shingles.append(Counter(keys.tolist()))
            if len(own) >= SHINGLE_WORDS:
                for into, held in ((runs, len(own)), (short, unchanged_words(len(own)))):
                    size = max(s for s in sizes if s + stride(s) - 1 <= held)
                    into[size] += [(int(f), item, at) for at, f in enumerate(fingerprints(bit_sums(keys), size))]
        self.runs, self.short = (
            {size: tuple(np.array(x, dtype=kind) for x, kind in zip(zip(*sorted(rows)), (np.uint64, np.int64, np.int64))) for size, rows in found.items()}
            for found in (runs, short)
        )
        self.near = {size: [self._near(rows[0], k) for k in range(len(BLOCKS))] for size, rows in self.runs.items()}

    @staticmethod
    def block(prints: np.ndarray, k: int) -> np.ndarray:
        return (prints >> np.uint64(sum(BLOCKS[:k]))) & np.uint64((1 << BLOCKS[k]) - 1)

    def _near(self, prints: np.ndarray, k: int) -> np.ndarray:
        """For each value of block ``k``, in how many bits it differs from the nearest item's."""
        bits = np.full(1 << BLOCKS[k], 64, dtype=np.uint8)
        bits[self.block(prints, k)] = 0
        for bit in range(BLOCKS[k]):
            pairs = bits.reshape(-1, 2, 1 << bit)
            np.minimum(pairs, pairs[:, ::-1] + 1, out=pairs)
        return bits

    def close(self, size: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, run) pairs of fingerprints within the radius."""
        least = sum(self.near[size][k][self.block(prints, k)] for k in range(len(BLOCKS)))
        places = np.flatnonzero(least <= RADIUS)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for start in range(0, len(places), 4096):
            part = places[start : start + 4096]
            at, run = np.nonzero(np.bitwise_count(prints[part][:, None] ^ self.runs[size][0][None, :]) <= RADIUS)
            found.append((part[at], run))
        return tuple(np.concatenate(x) for x in zip(*found))

    def same(self, size: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, short run) pairs of equal fingerprints."""
        known = self.short[size][0]
        first = np.searchsorted(known, prints)
        places = np.flatnonzero(known[np.minimum(first, len(known) - 1)] == prints)
        first = first[places]
        many = np.searchsorted(known, prints[places], side="right") - first
        return np.repeat(places, many), np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)

    def search(self, words: np.ndarray, counts: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """For every (row, item) that match: the best similarity, and the word at which that run starts."""
        row = np.repeat(np.arange(len(counts)), counts)
        first = np.cumsum(counts) - counts
        candidates: set[tuple[int, int, int]] = set()
        sizes = sorted({*self.runs, *self.short})
        overlap = max(sizes, default=0) - 1
        for start in range(0, len(words), WORDS_AT_ONCE):
            part = words[start : start + WORDS_AT_ONCE + overlap]
            keys, _ = ngram_keys(part, np.array([len(part)]), SHINGLE_WORDS)
            if not len(keys):
                break
            sums = bit_sums(keys)
            for size in sizes:
                prints = fingerprints(sums[: WORDS_AT_ONCE + size], size, stride(size))
                for known, pairs in ((self.runs, self.close), (self.short, self.same)):
                    if size not in known:
                        continue
                    _, items, offsets = known[size]
                    places, runs = pairs(size, prints)
                    places = places * stride(size) + start
                    whole = row[places] == row[places + size - 1]
                    places, runs = places[whole], runs[whole]
                    candidates.update(zip(row[places].tolist(), items[runs].tolist(), (places - first[row[places]] - offsets[runs]).tolist()))
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for r, item, at in candidates:
            at = min(max(at, 0), max(0, int(counts[r]) - self.lengths[item]))
            own = words[first[r] + at : first[r] + min(counts[r], at + self.lengths[item])]
            similarity = self.similarity(item, own)
            if similarity >= SIMILARITY:
                best[r, item] = max(best.get((r, item), (0.0, 0)), (similarity, -at))
        return {pair: (similarity, -at) for pair, (similarity, at) in best.items()}

    def similarity(self, item: int, words: np.ndarray) -> float:
        """Weighted Jaccard: each shingle weighs as often as it occurs."""
        own = Counter(ngram_keys(words, np.array([len(words)]), SHINGLE_WORDS)[0].tolist())
        shared = (own & self.shingles[item]).total()
        return shared / max(1, own.total() + self.shingles[item].total() - shared)


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    items = benchmark.select("item_id", "text").where("text is not null").toLocalIterator()
    while block := [(row[0], row[1]) for row in itertools.islice(items, ITEMS_PER_PASS)]:
        yield block


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item it holds: id, ``item_id``, ``similarity`` and ``start_word``.

    A pair is returned if some run of the document's words, as long as the item, is at least
    ``SIMILARITY`` like it. Items of fewer than five words are not looked for, as they
    occur by chance. The benchmark is taken in blocks of ``ITEMS_PER_PASS`` items, each with a
    pass over the documents. NULL texts hold nothing, and repeated ids are reported for each row.
    """
    spark = documents.sparkSession
    id_type = documents.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, item_id long, similarity double, start_word long"
    found = spark.createDataFrame([], schema)
    for block in _passes(benchmark):
        items = spark.sparkContext.broadcast(block)  # at most ITEMS_PER_PASS

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items.value)
            for batch in batches:
                for group in row_groups(batch, text_column):
                    hits = sorted(index.search(*word_keys(group[text_column])).items())
                    yield pa.RecordBatch.from_arrays(
                        [
                            group[id_column].take(pa.array([row for (row, _), _ in hits], pa.int64())),
                            pa.array([index.ids[item] for (_, item), _ in hits], pa.int64()),
                            pa.array([similarity for _, (similarity, _) in hits], pa.float64()),
                            pa.array([at for _, (_, at) in hits], pa.int64()),
                        ],
                        [id_column, "item_id", "similarity", "start_word"],
                    )

        found = found.unionByName(documents.select(id_column, text_column).mapInArrow(search, schema))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item.

    Rows are told apart by id and text, since an id may be missing or stand on several documents.
    """
    row = F.struct(F.col("doc_id"), F.xxhash64("text"))
    leaks = find_leaks(documents.select(row.alias("row"), "text"), benchmark, id_column="row").select(F.col("row").alias("leak")).distinct()
    return documents.join(leaks, row.eqNullSafe(leaks["leak"]), "left_anti")


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
