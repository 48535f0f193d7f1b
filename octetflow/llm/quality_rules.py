"""Quality rules learned as a decision list, and applied as one Spark conditional expression.

Documents get plain statistics (lengths, symbols, repetitions). From labelled documents,
sequential covering learns one rule after another: it grows a conjunction of thresholds until it
catches only unfit documents, prunes conditions that do not hold up on documents kept aside,
keeps the rule if it is precise enough, and goes on with what the rule has not caught. The rules
read like ``n_symbols per word > 0.8 and ...`` and become ``CASE WHEN`` branches in that order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.llm.storage import table

#: Labelled documents that the rules are learned from at most, taken in order of a hash of the id.
SAMPLE_ROWS = 20_000
#: A word marks unfit documents if it is in this share of them at least, and this share of its documents is unfit.
MARKED_SHARE, MARKED_PRECISION = 0.05, 0.95
SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ("n_words", "word_length", "symbols", "repeats", "dup_lines", "capitals", "stops", "distinct", "marked")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the array holds at least twice."""

    def windows(w: Column) -> Column:
        keys = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda a, i: F.xxhash64(a, F.get(w, i + 1), F.get(w, i + 2)))
        return _let(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), F.lit(0)).otherwise(covered(k)))

    def covered(keys: Column) -> Column:
        ordered = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        twice = _let(ordered, lambda o: F.filter(o, lambda x, j: ((j > 0) & (F.get(o, j - 1)["k"] == x["k"])) | F.coalesce(F.get(o, j + 1)["k"] == x["k"], F.lit(False))))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        steps = _let(starts, lambda s: F.transform(s, lambda a, j: F.least(F.lit(3), F.coalesce(F.get(s, j + 1) - a, F.lit(3)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return _let(words, windows)


def with_statistics(documents: DataFrame, text: str = "text", marked: list[str] | None = None) -> DataFrame:
    """Add the counts of every text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the learner's own.

    A NULL text has no words. Words are split at ASCII white space.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    filled = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    marks = r"(?i)\b(?:" + "|".join(map(re.escape, marked)) + r")\b" if marked else None
    split = documents.withColumn("_words", F.array_remove(F.split(body, SPACE), ""))
    return split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": _let(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
            "n_capitals": F.regexp_count(body, F.lit(r"\p{Lu}")).cast("long"),
            "n_stops": F.regexp_count(body, F.lit(r"[!?.]")).cast("long"),
            "n_distinct": F.size(F.array_distinct("_words")).cast("long"),
            "n_marked": (F.regexp_count(body, F.lit(marks)) if marks else F.lit(0)).cast("long"),
        }
    ).drop("_words")


def measures() -> dict[str, Column]:
    """What rules may test: counts relative to the text's length."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / words,
        "repeats": F.col("n_repeat_words") / words,
        "dup_lines": F.col("n_dup_lines").cast("double"),
        "capitals": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "stops": F.col("n_stops") / words,
        "distinct": F.col("n_distinct") / words,
        "marked": F.col("n_marked") / words,
    }


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        column = values[:, MEASURES.index(self.measure)]
        return column > self.threshold if self.above else column <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _caught(rule: Rule, values: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(values) for c in rule]) if rule else np.ones(len(values), dtype=bool)


def _best_condition(values: np.ndarray, unfit: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold that most raises the share of unfit rows, weighed by how many it catches."""
    p, n = unfit.sum(), len(unfit)
    before, best = np.log2(p / n), (0.0, None)
    for k, name in enumerate(MEASURES):
        order = np.argsort(values[:, k], kind="stable")
        column, low = values[order, k], np.cumsum(unfit[order])
        cuts = np.flatnonzero(column[1:] > column[:-1])
        for above in (False, True):
            hits = p - low[cuts] if above else low[cuts]
            rows = n - cuts - 1 if above else cuts + 1
            gain = hits * (np.log2(np.maximum(hits, 1e-9) / rows) - before)
            if len(gain) and gain.max() > best[0]:
                at = cuts[gain.argmax()]
                best = (float(gain.max()), Condition(name, above, float((column[at] + column[at + 1]) / 2)))
    return best


def learn_rules(
    values: np.ndarray, unfit: np.ndarray, aside: np.ndarray | None = None, precision: float = 0.95, least: int = 5, longest: int = 4
) -> list[Rule]:
    """Sequential covering: rules for unfit rows, each at least ``precision`` right on rows it was not grown on.

    ``values`` has one column for each of ``MEASURES``. Rows ``aside`` (by default, every third) are kept for pruning. A rule that
    catches fewer than ``least`` of those is not trusted, and ends the search. Rows of one class give no rules.
    """
    aside = np.arange(len(unfit)) % 3 == 2 if aside is None else aside
    rules: list[Rule] = []
    left = np.ones(len(unfit), dtype=bool)
    while True:
        grow, prune = left & ~aside, left & aside
        rule: Rule = ()
        while len(rule) < longest:
            inside = grow & _caught(rule, values)
            if not unfit[inside].any() or unfit[inside].all():
                break
            gain, condition = _best_condition(values[inside], unfit[inside])
            if condition is None:
                break
            rule += (condition,)

        def worth(r: Rule) -> float:
            hit = unfit[prune & _caught(r, values)]
            return (2 * hit.sum() - len(hit)) / max(1, len(hit))

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = unfit[prune & _caught(rule, values)] if rule else np.array([])
        if len(hit) < least or hit.mean() < precision:
            return rules
        rules.append(rule)
        left &= ~_caught(rule, values)


def rule_number(rules: list[Rule]) -> Column:
    """The ordered conditional expression: the number of the first rule that holds, from 1, else 0."""
    columns = measures()
    number = None
    for k, rule in enumerate(rules, 1):
        tests = [columns[c.measure] > c.threshold if c.above else columns[c.measure] <= c.threshold for c in rule]
        both = tests[0]
        for test in tests[1:]:
            both = both & test
        number = F.when(both, k) if number is None else number.when(both, k)
    return F.lit(0) if number is None else number.otherwise(0)


def marked_words(labelled: DataFrame, text: str = "text") -> list[str]:
    """Words that occur almost only in documents labelled unfit, most frequent first."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"\p{L}{3,}"), F.lit(0)))
    total = labelled.agg(F.coalesce(F.sum("unfit"), F.lit(0))).first()[0]
    counts = labelled.select("unfit", F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("unfit").alias("bad"))
    often = (F.col("bad") >= max(5, MARKED_SHARE * total)) & (F.col("bad") >= MARKED_PRECISION * F.col("n"))
    # Each is in MARKED_SHARE of the unfit texts of a bounded sample, so there are few.
    return [row["word"] for row in counts.where(often).orderBy(F.desc("bad"), "word").collect()]


def learn_from_labels(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], list[Rule]]:
    """Marked words and rules from at most ``sample_rows`` labelled documents; without labels, none.

    A document is unfit if its quality is 0 or it is toxic; labels with a NULL in them are not used.
    """
    unfit = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    sample = labels.select("doc_id", unfit.alias("unfit")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by sample_rows
    # Words are chosen without the rows that judge the rules.
    aside = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 2
    marked = marked_words(labelled.where(~aside))
    found = with_statistics(labelled, marked=marked).select("doc_id", "unfit", aside.alias("aside"), *(c.alias(f"m_{k}") for k, c in measures().items()))
    rows = sorted(found.collect())
    if not rows:
        return marked, []
    values = np.array([row[3:] for row in rows], dtype=float)
    return marked, learn_rules(values, *(np.array([row[k] for row in rows], dtype=bool) for k in (1, 2)))


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with their statistics, ``base_failed``, ``rule`` (the first rule caught, else 0) and ``kept``.

    A document fails the base test if it has fewer than 50 words or more than half of them in
    repeated three-word windows. Columns of these names in ``documents`` are replaced.
    """
    marked, rules = learn_from_labels(documents, labels)
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = with_statistics(documents, marked=marked).withColumn("base_failed", base).withColumn("rule", rule_number(rules))
    return counted.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document, with the statistics it rests on."""
    verdicts = quality_verdicts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
