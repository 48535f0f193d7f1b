"""Language-model scores from a weighted backoff automaton.

The model is a smoothed bigram model. Every word that was seen as a history is a state. An arc leads from it for each word that
followed it, with that word's smoothed probability; for any other word, a weighted failure arc
leads to the root, which knows single words. A text is read once from left to right: each word
takes an arc, adds its log-probability, and leaves the state for the next word.

Counts come from the whole corpus, but no task holds the whole model: a block of texts gets the states
and arcs that its own words can reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from octetflow.llm.corpus_counts import EXTRA, FREE, Totals, in_blocks, with_totals
from octetflow.llm.storage import table
from octetflow.llm.words import PLACES, mixed, word_keys

#: The end of a text counts as a word, and is also the history of a text's first word.
END = np.uint64(0x5DEECE66D1234560)
#: Odds that a history seen n times is right about its next word: the first value, times n to the power of the second.
#: Chosen on held-out prose. Most words after a rare history are new to it, after a frequent one far fewer.
TRUST = (0.1, 0.28)
SCORES = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def tokens(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words with an END after each text, and the number of tokens of each text."""
    words, counts = word_keys(texts["text"])
    return np.insert(words & ~FREE, np.cumsum(counts), END), counts + 1


def histories(keys: np.ndarray) -> np.ndarray:
    """The token before each token; texts follow one another, so a first word comes after an END."""
    return np.concatenate([[END], keys[:-1]]).astype(np.uint64)


def pair_keys(before: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mixed(before * PLACES[0] + keys * PLACES[1]) & ~FREE | EXTRA


def _keys(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = tokens(texts)
    learn = np.repeat(~texts["held_out"].to_numpy(), counts)
    return np.concatenate([keys, pair_keys(histories(keys), keys)]), np.concatenate([learn, learn])


def trust(seen: np.ndarray) -> np.ndarray:
    """The share of probability that a history keeps for the words that followed it; the rest goes to the root."""
    odds = np.where(seen > 0, TRUST[0] * np.maximum(seen, 1) ** TRUST[1], 0.0)
    return odds / (1 + odds)


class Automaton:
    """The part of the model that a block's words can reach. States and words share their numbers."""

    def __init__(self, words: np.ndarray, before: np.ndarray, after: np.ndarray, totals: Totals):
        seen = totals.of(words)
        root = (seen + 1) / (totals.sum + totals.kinds + 1)
        self.root = np.log10(root)
        own = trust(seen)
        self.failure = np.log10(1 - own)
        together = totals.of(pair_keys(words[before], words[after]))
        arcs = np.flatnonzero(together)
        before, after = before[arcs], after[arcs]
        weights = np.log10(own[before] * together[arcs] / seen[before] + (1 - own[before]) * root[after])
        self.size = len(words)
        self.arcs = dict(zip((before * self.size + after).tolist(), weights.tolist()))

    def scores(self, words: np.ndarray, counts: np.ndarray, start: int) -> list[float]:
        """The log10 probability of every text, in one traversal."""
        arcs, size = self.arcs.get, self.size
        root, failure = self.root.tolist(), self.failure.tolist()
        scores, at = [], 0
        for count in counts.tolist():
            score, state = 0.0, start
            for word in words[at : at + count].tolist():
                weight = arcs(state * size + word)
                score += failure[state] + root[word] if weight is None else weight
                state = word
            scores.append(score)
            at += count
        return scores


def score_texts(documents: DataFrame, held_out: str = "held_out", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The log10 probability of every text under a model learned from the rows whose ``held_out`` is false.

    Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (single words with add-one smoothing) and ``score``. Words are split at ASCII white space, with A to Z in
    lower case. A NULL text is an empty one and holds only its end. Ids may be NULL or repeat. With nothing to learn
    from, every token is unknown.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.col(held_out).alias("held_out"))

    def use(block: pa.Table, totals: Totals) -> pa.Table:
        keys, counts = tokens(block)
        words, numbers = np.unique(keys, return_inverse=True)
        start = int(np.searchsorted(words, END))
        before = np.concatenate([[start], numbers[:-1]])
        pairs = np.unique(before * len(words) + numbers)
        automaton = Automaton(words, pairs // len(words), pairs % len(words), totals)
        firsts = np.cumsum(counts) - counts
        return pa.table(
            {
                "id": block["id"],
                "held_out": block["held_out"],
                "n_tokens": counts,
                "n_known": np.add.reduceat((totals.of(words) > 0)[numbers].astype(np.int64), firsts),
                "train_tokens": np.full(len(counts), totals.sum),
                "base_score": np.add.reduceat(automaton.root[numbers], firsts),
                "score": automaton.scores(numbers, counts, start),
            }
        )

    return with_totals(in_blocks(texts), _keys, use, f"id {id_type}, {SCORES}").withColumnRenamed("id", id_column)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them, dealt by a checksum of the id."""
    documents = table(spark, data_dir, "documents")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    return score_texts(documents.withColumn("held_out", fold == 2))
