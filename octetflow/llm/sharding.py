"""Sharding by differencing: documents go to a fixed number of shards of nearly equal bytes, equal texts together.

The Karmarkar-Karp method keeps a set of partial partitions, each a list of one sum per
shard. It repeatedly takes the two whose sums spread most and adds them in opposite order, the
largest sum of one on the smallest of the other, until one partition is left.

On a cluster this runs in two levels. Groups of equal texts are hashed into buckets of
bounded size, and each bucket is differenced in a task of its own. What remains of a bucket is
one partial partition, so the driver differences only one short list of sums per bucket.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.llm.storage import numbered, stored, table

#: Bytes that every row takes besides its text.
ROW_OVERHEAD = 16
#: Groups of equal texts that one task differences at a time.
GROUPS_PER_BUCKET = 50_000


def difference(partitions: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Combine partial partitions until one is left; give for each the final shard of every position.

    A partition is an array of sums, one per shard, in falling order.
    """
    shards = len(partitions[0])
    sums = {i: np.asarray(p, dtype=np.int64) for i, p in enumerate(partitions)}
    heap = [(-int(p[0] - p[-1]), i) for i, p in sums.items()]
    heapq.heapify(heap)
    joined: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(-both, kind="stable")
        new = len(partitions) + len(joined)
        joined.append((a, b, order.astype(np.int32)))
        sums[new] = both[order]
        heapq.heappush(heap, (-int(sums[new][0] - sums[new][-1]), new))
    final = {heap[0][1]: np.arange(shards, dtype=np.int32)}
    for step in range(len(joined) - 1, -1, -1):
        a, b, order = joined[step]
        shard_of = np.empty(shards, dtype=np.int32)
        shard_of[order] = final.pop(len(partitions) + step)
        final[a], final[b] = shard_of, shard_of[::-1]
    return [final[i] for i in range(len(partitions))]


def _difference_bucket(shards: int):
    def run(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("bytes", "descending"), ("content", "ascending")])
        sizes = bucket["bytes"].to_numpy()
        singles = np.zeros((len(sizes), shards), dtype=np.int64)
        singles[:, 0] = sizes
        part = np.array([places[0] for places in difference(singles)], dtype=np.int32)
        return pa.table({"content": bucket["content"], "bucket": bucket["bucket"], "part": part, "bytes": sizes})

    return run


def _merge_buckets(sums: Iterator, shards: int) -> list[tuple[int, int, int]]:
    """(bucket, part, shard) for every bucket's partial partition."""
    by_bucket: dict[int, np.ndarray] = {}
    for row in sums:
        by_bucket.setdefault(row["bucket"], np.zeros(shards, dtype=np.int64))[row["part"]] = row["bytes"]
    if not by_bucket:
        return []
    orders = {k: np.argsort(-v, kind="stable") for k, v in by_bucket.items()}
    final = difference([by_bucket[k][orders[k]] for k in by_bucket])
    return [(k, int(part), int(shard)) for k, places in zip(by_bucket, final) for part, shard in zip(orders[k], places)]


def balanced_shards(documents: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every row in a shard from 0 to ``shards - 1`` so that shards hold nearly equal bytes.

    Returns the id, ``size`` (UTF-8 bytes of the text plus ``ROW_OVERHEAD``), ``text_crc32``,
    ``shard`` and ``slot`` (the row's place in its shard, without gaps). Rows with equal texts
    share a shard, however many they are; a NULL text counts as an empty one. Ids may be NULL or
    repeat: every row is placed. No rows give no rows.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = stored(
        documents.select(
            F.col(id_column).alias(id_column),
            (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            # Two texts with one hash would only share a shard, which is allowed.
            F.xxhash64(text).alias("content"),
        ),
        "shard-rows",
    )
    groups = rows.groupBy("content").agg(F.sum("size").alias("bytes"))
    buckets = max(1, math.ceil(rows.count() / GROUPS_PER_BUCKET))
    parts = stored(
        groups.withColumn("bucket", F.pmod("content", F.lit(buckets)).cast("int"))
        .groupBy("bucket")
        .applyInArrow(_difference_bucket(shards), "content long, bucket int, part int, bytes long"),
        "shard-parts",
    )
    sums = parts.groupBy("bucket", "part").agg(F.sum("bytes").alias("bytes"))
    merged = spark.createDataFrame(_merge_buckets(sums.toLocalIterator(), shards), "bucket int, part int, shard int")
    placed = stored(
        rows.join(parts.select("content", "bucket", "part"), "content").join(merged, ["bucket", "part"]).select(id_column, "size", "text_crc32", "shard"),
        "shard-placed",
    )
    return numbered(placed, "shard", [id_column, "text_crc32"], "slot")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return balanced_shards(table(spark, data_dir, "documents"), 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
