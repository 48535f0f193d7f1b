"""Phrases whose words belong together, found by Rabin-Karp fingerprints of every word n-gram.

Running polynomial sums over a text give the fingerprint of any run of its words by one subtraction. Tasks
exchange fingerprints, not phrases: lists of them are added up over the corpus and answered to the blocks of
texts in which they occur. Only there, and only where a fingerprint is frequent, the phrase is read from the text. Phrases
are then counted anew as text, so two that share a fingerprint are told apart and every figure is exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from octetflow.llm.corpus_counts import FREE, Totals, in_blocks, with_totals
from octetflow.llm.storage import stored, table

#: Words in a phrase at most, and occurrences that make it a candidate.
MAX_WORDS, MIN_COUNT = 3, 10
#: A phrase is left out if a longer one around it occurs at least this often for each hundred times of its own.
PART_OF_LONGER = 50
#: Phrases reported for each language.
TOP = 2000
#: Text bytes that are worked on at once. Texts are cut there only where a phrase ends.
SEGMENT = 1 << 20
STEP = 0x9E3779B97F4A7C15
UNSTEP = pow(STEP, -1, 1 << 64)

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_gap = np.isin(np.arange(256), [9, 32])
_break = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
_values = np.random.default_rng(23).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=4)
def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Words:
    """The words of a stretch of text, in lower case and with one space between them, so that a phrase is a slice."""

    def __init__(self, text: bytes):
        data = _lower[np.frombuffer(text, np.uint8)]
        broken = _break[data]
        inside = np.concatenate([[False], ~(broken | _gap[data]), [False]])
        starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
        ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        breaks = np.concatenate([[0], np.cumsum(broken)])
        #: The unbroken run of words that each word lies in.
        self.piece = breaks[starts]
        kept = np.concatenate([inside[1:-1], [False]])
        kept[ends] = True
        self.data = np.append(data, np.uint8(32))[kept]
        self.data[np.cumsum(ends - starts + 1) - 1] = 32
        self.ends = np.cumsum(ends - starts + 1) - 1
        self.starts = self.ends - (ends - starts)

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Where every phrase of ``n`` words starts and ends."""
        last = max(0, len(self.starts) - n + 1)
        whole = self.piece[:last] == self.piece[n - 1 :][:last]
        return self.starts[:last][whole], self.ends[n - 1 :][:last][whole]

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray, language: int) -> np.ndarray:
        size = 1 << max(20, len(self.data).bit_length())
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_values[self.data] * _powers(STEP, size)[: len(self.data)])])
        keys = (sums[ends] - sums[starts]) * _powers(UNSTEP, size)[starts] + np.uint64(language)
        for _ in range(2):
            keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (keys ^ (keys >> np.uint64(32))) & ~FREE

    def texts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The phrases themselves."""
        sizes = ends - starts
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[places])])


def _segments(block: pa.Table) -> Iterator[tuple[str, bytes]]:
    """The block's texts by language, a segment at a time. Texts do not run into each other."""
    for language in pc.unique(block["lang"]).to_pylist():
        held, size = [], 0
        for text in block["text"].filter(pc.equal(block["lang"], language)):
            data, at = text.as_buffer().to_pybytes(), 0
            while at < len(data):
                end = _phrase_end(data, at + SEGMENT)
                held.append(data[at:end])
                size += end - at
                at = end
                if size >= SEGMENT:
                    yield language, b"\n".join(held)
                    held, size = [], 0
        if held:
            yield language, b"\n".join(held)


def _phrase_end(data: bytes, at: int) -> int:
    """The first place from ``at`` on where no phrase goes on."""
    while at < len(data):
        near = np.flatnonzero(_break[np.frombuffer(data, np.uint8, min(4096, len(data) - at), at)])
        if len(near):
            return at + int(near[0])
        at += 4096
    return len(data)


def _keys(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every phrase of one to ``MAX_WORDS`` words."""
    found = [np.empty(0, np.uint64)]
    for language, text in _segments(block):
        words = Words(text)
        found += [words.fingerprints(*words.phrases(n), zlib.crc32(language.encode())) for n in range(1, MAX_WORDS + 1)]
    keys = np.concatenate(found)
    return keys, np.ones(len(keys), dtype=bool)


def _frequent(block: pa.Table, totals: Totals, min_count: int) -> pa.Table:
    """The block's phrases with frequent fingerprints, read from its texts and counted as text; a NULL phrase counts all words."""
    of: dict[str, list[pa.Array]] = {}
    sizes: dict[str, int] = {}
    for language, text in _segments(block):
        words = Words(text)
        sizes[language] = sizes.get(language, 0) + len(words.starts)
        for n in range(1, MAX_WORDS + 1):
            starts, ends = words.phrases(n)
            often = totals.of(words.fingerprints(starts, ends, zlib.crc32(language.encode()))) >= min_count
            of.setdefault(language, []).append(pc.value_counts(words.texts(starts[often], ends[often])))
    tables = [pa.table({"lang": list(sizes), "phrase": pa.nulls(len(sizes), pa.string()), "f": pa.array(sizes.values(), pa.int64())})]
    for language, counted in of.items():
        phrases = pa.chunked_array([c.field("values") for c in counted]).cast(pa.string())
        counts = pa.chunked_array([c.field("counts") for c in counted])
        own = pa.table({"phrase": phrases, "f": counts}).group_by("phrase").aggregate([("f", "sum")])
        tables.append(pa.table({"lang": pa.repeat(language, len(own)), "phrase": own["phrase"], "f": own["f_sum"]}))
    return pa.concat_tables(tables)


def frequent_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT) -> DataFrame:
    """Every phrase of one to ``MAX_WORDS`` words that occurs ``min_count`` times in a language: ``lang``, ``phrase`` and ``f``.

    The row with a NULL phrase holds the number of all words of the language. A to Z are read as lower case. Phrases do not
    reach over ``. , ; : ! ?`` or a line end. Texts without a language form one of their own, ``und``.
    """
    texts = in_blocks(documents, text).select(
        "block", F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang")
    )
    counted = with_totals(texts, _keys, lambda block, totals: _frequent(block, totals, min_count), "lang string, phrase string, f long", exact=False)
    summed = counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    return summed.where(F.col("phrase").isNull() | (F.col("f") >= min_count))


def _words(phrase: Column, begin: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), begin, count), " ")


def cohesion(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts of up to 16 digits."""
    a, left, right = (c.cast("decimal(16,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1000000) * (a * a), left * right)


def collocations(phrases: DataFrame, top: int = TOP) -> DataFrame:
    """The phrases of two words and more that hold together best, from a stored table of :func:`frequent_phrases`.

    A phrase is cut in two at each place; its weakest cut, the first one among equals, gives ``l``, ``r`` and ``score``. Phrases that mostly occur
    inside a longer one are left out. Each language gets ranks from 1 to ``top``, by score, then count, then the
    phrase in UTF-8 order. ``a`` is the phrase's count and ``n`` that of all words of its language.
    """
    counts = phrases.where(F.col("phrase").isNotNull())
    size = F.size(F.split("phrase", " "))
    found = counts.select("lang", "phrase", F.col("f").alias("a"), size.alias("words")).where("words > 1")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": _words(F.col("phrase"), 1, F.col("k")), "right": _words(F.col("phrase"), F.col("k") + 1, F.col("words") - F.col("k"))})
    scored = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    scored = scored.join(counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(cohesion(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("words") - n + 1), lambda at: _words(F.col("phrase"), at, n)))))
    around = found.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    whole = weakest.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < PART_OF_LONGER * F.col("a")))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    flat = whole.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("part"))
    # The best of each part first: a language may hold most phrases.
    best = flat.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = phrases.where(F.col("phrase").isNull()).select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language over all documents."""
    return collocations(stored(frequent_phrases(table(spark, data_dir, "documents")), "frequent-phrases"))
