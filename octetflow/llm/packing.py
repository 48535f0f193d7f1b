"""Packing by minimum bin slack: token sequences of a fixed length, as full as the pieces allow.

Texts become token ids; only a text longer than a sequence is cut. For one sequence, a
subset-sum table held in a bitset finds the combination of available piece lengths that leaves
the least slack. That combination is taken out, as often as the pieces allow, and the search
goes on with what is left. It works on the number of pieces of each length, which is a table of
at most ``capacity`` rows however many texts there are; Spark then hands out the places.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.llm.storage import numbered, stored, table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
#: How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Longer texts go through the ``tokenizers`` library: the quick encoder fails on a run of a million blanks.
LONG_TEXT = 1 << 17


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """A function that gives a text's ids as the ``tokenizers`` library does, for a byte-level JSON vocabulary.

    In these vocabularies an id is the rank of its merge, so the ranks alone give the same ids, several times
    faster. Very long texts, and those that spell an added token, are left to the library itself.
    """
    import tiktoken

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    model = json.loads(vocabulary)
    added = [t["content"] for t in model["added_tokens"]]
    ranks = {bytes(byte_of[c] for c in word): rank for word, rank in model["model"]["vocab"].items() if word not in added}
    quick = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if len(text) > LONG_TEXT or any(token in text for token in added):
            return _library(vocabulary).encode(text, add_special_tokens=False).ids
        return quick.encode_ordinary(text)

    return encode


@lru_cache(maxsize=2)
def _library(vocabulary: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary)


def token_pieces(
    documents: DataFrame,
    tokenizer_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """The token pieces of every text: id, ``piece``, ``start``, ``length`` and ``ids_crc32``, and ``ids`` on request.

    A text's ids end with ``END_OF_TEXT``, so an empty or NULL text is one piece of one token. A
    text of more than ``capacity`` ids is cut into pieces of ``capacity``, the first one taking
    what is left over. Ids may be NULL or repeat; each row is cut on its own.
    """
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    id_type = documents.schema[id_column].dataType.simpleString()
    ids_field = ", ids array<int>" if keep_ids else ""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value)
        for batch in batches:
            of, piece, start, length, crc, kept = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END_OF_TEXT], dtype="<u4")
                begin, end = 0, len(ids) % capacity or min(capacity, len(ids))
                while begin < len(ids):
                    of.append(row)
                    piece.append(piece[-1] + 1 if begin else 0)
                    start.append(begin)
                    length.append(end - begin)
                    crc.append(zlib.crc32(ids[begin:end].tobytes()))
                    if keep_ids:
                        kept.append(ids[begin:end].astype(np.int32))
                    begin, end = end, end + capacity
            columns = [batch.column(0).take(pa.array(of, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(kept, pa.list_(pa.int32()))] * keep_ids,
                [id_column, "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids,
            )

    return documents.select(id_column, text_column).mapInArrow(
        cut, f"`{id_column}` {id_type}, piece int, start long, length long, ids_crc32 long{ids_field}"
    )


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """The combination of available lengths that fills ``capacity`` best; it holds the longest length.

    Bit n of ``sums`` says that some combination adds up to n. Lengths are tried in falling
    order, and the search ends as soon as one combination leaves no slack.
    """
    longest = max(counts)
    room = capacity - longest
    sums, steps = 1, []
    limit = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        for _ in range(min(counts[length] - (length == longest), room // length)):
            grown = sums | (sums << length) & limit
            if grown == sums:
                break
            steps.append((length, sums))
            sums = grown
        if sums >> room & 1:
            break
    left, chosen = sums.bit_length() - 1, Counter([longest])
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen[length] += 1
            left -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go, by length and rank: (length, first rank, end rank, first sequence, pieces in each, offset).

    A combination is used as often as its scarcest length allows, so there are few of them.
    """
    left, used, plan, sequence = dict(counts), Counter(), [], 0
    while left:
        chosen = fullest(left, capacity)
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            plan.append((length, used[length], used[length] + n * times, sequence, n, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens, in as few sequences as found.

    ``pieces`` is read three times: pass a stored table. Each sequence is filled from offset 0
    without gaps. No pieces give no rows.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    # At most a few rows for each length up to the capacity.
    plan = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, capacity),
        "_length long, _from long, _to long, _first long, _each long, _at long",
    )
    order = [c for c in pieces.columns if c in ("doc_id", "piece", "ids_crc32")] or ["length"]
    ranked = numbered(pieces, "length", order, "_rank")
    here = F.col("_rank") - F.col("_from")
    return (
        ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
        .withColumn("sequence_id", F.col("_first") + F.floor(here / F.col("_each")))
        .withColumn("offset", F.col("_at") + here % F.col("_each") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def sequences(placed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that kept their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_table(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all texts of ``documents`` into sequences of ``SEQUENCE_TOKENS`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packed(stored(token_pieces(documents, folder), "token-pieces"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few token sequences as minimum bin slack finds, one row for each piece."""
    return pack_table(table(spark, data_dir, "documents"))
