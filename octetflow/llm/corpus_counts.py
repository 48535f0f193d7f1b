"""Corpus-wide counts for keys that a task meets in its texts, without a table of all keys in any one place.

Texts are hashed into blocks of bounded size. Each block lists its distinct keys with its own
counts, cut into buckets by key. A bucket's task adds up the lists of all blocks, and answers each block with what
the others counted. Lists and answers travel as packed arrays, one row for each block and bucket; an
answer takes a bit for each key and a byte for each that other blocks counted too.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes of one block: what a task holds at a time, besides a single longer text.
BLOCK_BYTES = 10_000_000
#: Keys leave their two lowest bits free. The second one marks keys that are left out of ``Totals.sum`` and ``Totals.kinds``.
FREE, EXTRA = np.uint64(3), np.uint64(2)

Keys = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


class Totals:
    """What a block knows after the exchange: counts of its keys over all blocks."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, total: int, kinds: int):
        self.keys, self.counts, self.sum, self.kinds = keys, counts, total, kinds

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The counts of keys that the block listed."""
        return self.counts[np.searchsorted(self.keys, keys & ~np.uint64(1))]


def in_blocks(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``block``, a number that deals texts out to blocks of about ``BLOCK_BYTES``."""
    size = documents.agg(F.sum(F.octet_length(text)), F.count(F.lit(1))).first()
    blocks = max(1, math.ceil(((size[0] or 0) + 50 * size[1]) / BLOCK_BYTES))
    return documents.withColumn("block", F.pmod(F.xxhash64(*documents.columns), F.lit(blocks)).cast("int"))


def _own_counts(keys: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs where ``counted`` is set."""
    marked = np.sort((keys & ~np.uint64(1)) | counted.astype(np.uint64))
    plain = marked & ~np.uint64(1)
    starts = np.flatnonzero(np.concatenate([[True], plain[1:] != plain[:-1]])) if len(plain) else np.empty(0, np.int64)
    own = np.add.reduceat(marked & np.uint64(1), starts).astype(np.int64) if len(plain) else np.empty(0, np.int64)
    return plain[starts], own


def packed_counts(counts: np.ndarray) -> bytes:
    """Counts as bytes: a bit for each that is not zero, a byte for each of those, eight more for each above 254."""
    some = counts > 0
    large = counts[counts > 254]
    return np.packbits(some).tobytes() + np.minimum(counts[some], 255).astype(np.uint8).tobytes() + large.astype(np.int64).tobytes()


def unpacked_counts(data: bytes, size: int) -> np.ndarray:
    bits = -(-size // 8)
    some = np.unpackbits(np.frombuffer(data, np.uint8, bits), count=size).astype(bool)
    small = np.frombuffer(data, np.uint8, int(some.sum()), bits).astype(np.int64)
    small[small == 255] = np.frombuffer(data[bits + len(small) :], np.int64)
    counts = np.zeros(size, dtype=np.int64)
    counts[some] = small
    return counts


def with_totals(blocks: DataFrame, keys_of: Keys, use: Callable[[pa.Table, Totals], pa.Table], schema: str, exact: bool = True) -> DataFrame:
    """Run ``use`` on every block of texts, with the corpus-wide counts of the block's keys.

    ``keys_of`` gives a block's keys and which of them count, and must give the same each time.
    With ``exact`` unset, keys travel as 32 bits of theirs within a bucket: about one key in two
    thousand then gets a count too high, and none too low.
    """
    buckets = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    edges = np.array([(b << 64) // buckets for b in range(buckets)], dtype=np.uint64)
    wire = np.uint64 if exact else np.uint32

    def ask(texts: pa.Table) -> pa.Table:
        keys, own = _own_counts(*keys_of(texts))
        extra = (keys & EXTRA) > 0
        sent = keys if exact else (keys >> np.uint64(8)).astype(wire)
        cuts = [*np.searchsorted(keys, edges), len(keys)]
        parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        return pa.table(
            {
                "block": pa.array([texts["block"][0].as_py()] * buckets, pa.int32()),
                "bucket": pa.array(range(buckets), pa.int32()),
                "keys": pa.array([sent[p].tobytes() for p in parts], pa.binary()),
                "counts": pa.array([own[p].astype(np.uint32).tobytes() for p in parts], pa.binary()),
                "extra": pa.array([np.packbits(extra[p]).tobytes() for p in parts], pa.binary()),
            }
        )

    def answer(bucket: pa.Table) -> pa.Table:
        sizes = [len(k.as_py()) // wire().itemsize for k in bucket["keys"]]
        keys = np.frombuffer(b"".join(bucket["keys"].to_pylist()), wire)
        own = np.frombuffer(b"".join(bucket["counts"].to_pylist()), np.uint32).astype(np.int64)
        extra = np.concatenate([np.unpackbits(np.frombuffer(e.as_py(), np.uint8), count=n) for e, n in zip(bucket["extra"], sizes)]).astype(bool)
        distinct, place = np.unique(keys, return_inverse=True)
        totals = np.bincount(place, weights=own, minlength=len(distinct)).astype(np.int64)
        plain = np.zeros(len(distinct), dtype=bool)
        plain[place[~extra]] = True
        others = totals[place] - own
        told, at = [], 0
        for size in sizes:
            told.append(packed_counts(others[at : at + size]))
            at += size
        count = len(sizes)
        return pa.table(
            {
                "block": bucket["block"],
                "bucket": bucket["bucket"],
                "others": pa.array(told, pa.binary()),
                "total": pa.array([int(totals[plain].sum())] * count, pa.int64()),
                "kinds": pa.array([int((totals[plain] > 0).sum())] * count, pa.int64()),
            }
        )

    def finish(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys, counts = _own_counts(*keys_of(texts))
        cuts = [*np.searchsorted(keys, edges), len(keys)]
        for bucket, others in zip(answers["bucket"].to_pylist(), answers["others"].to_pylist()):
            counts[cuts[bucket] : cuts[bucket + 1]] += unpacked_counts(others, cuts[bucket + 1] - cuts[bucket])
        return use(texts, Totals(keys, counts, sum(answers["total"].to_pylist()), sum(answers["kinds"].to_pylist())))

    asked = blocks.groupBy("block").applyInArrow(ask, "block int, bucket int, keys binary, counts binary, extra binary")
    answers = asked.groupBy("bucket").applyInArrow(answer, "block int, bucket int, others binary, total long, kinds long")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, schema)
