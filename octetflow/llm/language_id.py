"""Language identification in two steps: the language family first, then the language within it.

Families differ in most of their letter groups, so a likelihood of letter groups tells them apart. Related
languages share many, so a linear support vector machine is trained for every pair of languages of one family,
and the language that wins most of its pairs is the answer. A text is judged by all of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from octetflow.llm.storage import stored, table

#: Language families by ISO 639-1 code. Languages that are not listed form one more family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu se",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "indo-aryan": "as bn gu hi mr ne or pa sa si ur",
    "semitic": "am ar he mt ti",
    "sinitic": "zh",
}
#: Texts of each language to learn from, on average; of a language with fewer, all are taken.
SAMPLE = 600
#: Letter groups are hashed to so many numbers.
GROUPS = 1 << 13
#: Rounds over a pair's texts, and the largest weight of one text.
ROUNDS, WEIGHT = 15, 10.0
#: How fast confidence rises with the lead of a family, and with the lead of a language.
FAMILY_SLOPE, PAIR_SLOPE = 30.0, 4.0
SEGMENT = 1 << 20
UNKNOWN = "und"

_folded = np.arange(256, dtype=np.uint8)
_folded[:128] = 32
_folded[97:123] = np.arange(97, 123)


def family_of(language: str) -> str:
    return next((family for family, codes in FAMILIES.items() if language.lower()[:2] in codes.split()), "other")


def letter_groups(text: str) -> np.ndarray:
    """How often each group of two to four bytes occurs in a text, by its number. Signs and digits count as spaces."""
    data = text.lower().encode("utf-8", "replace")
    counts = np.zeros(GROUPS, dtype=np.int64)
    for at in range(0, len(data) + 1, SEGMENT):
        # The last group of a segment reaches into the next one.
        part = _folded[np.frombuffer(b" " * (at == 0) + data[at : at + SEGMENT + 3] + b"   " * (at + SEGMENT >= len(data)), np.uint8)].astype(np.uint32)
        keys, last = part[:-3], len(part) - 3
        told = (part[:-3] != 32) | (part[1:-2] != 32)
        for n in range(1, 4):
            keys = keys * np.uint32(0x01000193) + part[n : last + n]
            mixed = (keys ^ (keys >> np.uint32(15))) * np.uint32(0x9E3779B1)
            counts += np.bincount((mixed >> np.uint32(19))[told], minlength=GROUPS)
    return counts


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts, one row a text, as rows of length 1, so that long and short texts weigh the same."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def separating_line(rows: np.ndarray, side: np.ndarray) -> np.ndarray:
    """A linear support vector machine for rows whose side is 1 or -1, by dual coordinate descent. The last weight is the offset."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    line, pull, lengths = np.zeros(rows.shape[1], np.float32), np.zeros(len(rows)), (rows**2).sum(axis=1)
    order = np.random.default_rng(0)
    for _ in range(ROUNDS):
        for k in order.permutation(len(rows)):
            new = min(max(pull[k] - (side[k] * float(rows[k] @ line) - 1) / lengths[k], 0.0), WEIGHT)
            if new != pull[k]:
                line += np.float32((new - pull[k]) * side[k]) * rows[k]
                pull[k] = new
    return line


class Model:
    """What was learned: letter-group likelihoods of each family, and a line for each pair of related languages."""

    def __init__(self, profiles: dict[str, np.ndarray], lines: dict[tuple[str, str], np.ndarray]):
        self.families: dict[str, list[str]] = {}
        for language in sorted(profiles):
            self.families.setdefault(family_of(language), []).append(language)
        # Each language of a family has the same say, however many texts it has.
        shares = np.array([sum(profiles[g] / max(profiles[g].sum(), 1) for g in of) / len(of) for of in self.families.values()]).reshape(-1, GROUPS)
        self.likelihoods = np.log(shares + 1e-6).astype(np.float32)
        self.lines = lines

    def predict(self, counts: np.ndarray) -> list[tuple[str, float]]:
        """The language and a confidence of 0 to 1 for every row of counts."""
        if not self.families:
            return [(UNKNOWN, 0.0)] * len(counts)
        fit = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32) @ self.likelihoods.T
        odds = np.exp(FAMILY_SLOPE * (fit - fit.max(axis=1, keepdims=True)))
        sure = odds.max(axis=1) / odds.sum(axis=1)
        rows, found = frequencies(counts), [(UNKNOWN, 0.0)] * len(counts)
        for number, languages in enumerate(self.families.values()):
            mine = np.flatnonzero(fit.argmax(axis=1) == number)
            wins = np.zeros((len(mine), len(languages)))
            for a, b in combinations(range(len(languages)), 2):
                line = self.lines[languages[a], languages[b]]
                first = 1 / (1 + np.exp(-PAIR_SLOPE * (rows[mine] @ line[:-1] + line[-1])))
                # A won pair counts more than any confidence.
                wins[:, a] += first + 2 * (first >= 0.5)
                wins[:, b] += 1 - first + 2 * (first < 0.5)
            best, others = wins.argmax(axis=1), len(languages) - 1
            share = wins.max(axis=1) / (3 * others) if others else np.ones(len(mine))
            for row, language, part in zip(mine, best, share):
                found[row] = languages[language], float(min(1.0, sure[row] * part))
        return found


def train(texts: DataFrame) -> Model:
    """Learn from ``text`` and ``lang``; rows without either are left out.

    About ``SAMPLE`` texts of each language are taken, chosen by a hash of the text, and each pair of related languages is
    trained in a task of its own. So the model's size follows from the number of languages, not of texts.
    """
    labelled = texts.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return Model({}, {})
    # One row for each language.
    shares = texts.sparkSession.createDataFrame([(r["lang"], SAMPLE / r["count"]) for r in sizes], "lang string, share double")
    chance = F.pmod(F.xxhash64("text", *[c for c in texts.columns if c not in ("text", "lang")]), F.lit(1 << 30)) / (1 << 30)
    chosen = labelled.join(F.broadcast(shares), "lang").where(chance < F.col("share")).select("lang", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = [letter_groups(text.as_py()).astype(np.uint32).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_pydict({"lang": batch["lang"], "groups": pa.array(groups, pa.binary())})

    sample = stored(chosen.mapInArrow(counted, "lang string, groups binary"), "language-sample")

    def matrix(rows: pa.Table) -> np.ndarray:
        return np.array([np.frombuffer(groups.as_py(), np.uint32) for groups in rows["groups"]])

    def profile(rows: pa.Table) -> pa.Table:
        return pa.table({"lang": [rows["lang"][0].as_py()], "groups": [matrix(rows).sum(axis=0, dtype=np.float64).tobytes()]})

    def line(rows: pa.Table) -> pa.Table:
        first, second = rows["first"][0].as_py(), rows["second"][0].as_py()
        rows = rows.sort_by([("lang", "ascending"), ("groups", "ascending")])
        side = np.where(np.array(rows["lang"].to_pylist()) == first, 1.0, -1.0)
        return pa.table({"first": [first], "second": [second], "line": [separating_line(frequencies(matrix(rows)), side).tobytes()]})

    profiles = {r["lang"]: np.frombuffer(r["groups"]) for r in sample.groupBy("lang").applyInArrow(profile, "lang string, groups binary").collect()}
    pairs = [(a, b) for a, b in combinations(sorted(profiles), 2) if family_of(a) == family_of(b)]
    if not pairs:
        return Model(profiles, {})
    sides = texts.sparkSession.createDataFrame([(side, a, b) for a, b in pairs for side in (a, b)], "lang string, first string, second string")
    lines = sample.join(F.broadcast(sides), "lang").groupBy("first", "second").applyInArrow(line, "first string, second string, line binary").collect()
    return Model(profiles, {(r["first"], r["second"]): np.frombuffer(r["line"], np.float32) for r in lines})


def identify(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, a confidence of 0 to 1; columns of these names are replaced.

    Texts that are NULL or hold no letter get ``und`` and 0. Nothing but the text has a say.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("lang_pred", "score")
    place = kept.columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = np.asarray(pc.fill_null(pc.match_substring_regex(batch.column(place), r"\p{L}"), False))
            found: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(letters)
            rows = np.flatnonzero(letters)
            for at in range(0, len(rows), 64):
                some = rows[at : at + 64]
                counts = np.array([letter_groups(batch.column(place)[int(k)].as_py()) for k in some])
                for k, answer in zip(some, shared.value.predict(counts)):
                    found[k] = answer
            languages, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(judge, schema)


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them, dealt by a checksum of the id."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang", (fold == 1).alias("held_out"))
    model = train(documents.where(~F.col("held_out")).select("doc_id", "text", "lang"))
    return identify(documents.drop("lang"), model).drop("text")
