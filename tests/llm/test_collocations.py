"""Collocations against a brute-force count, with odd rows and colliding fingerprints."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from octetflow.llm import collocations, corpus_counts


def directly(rows, min_count, top):
    """All figures from plain counters over phrases as text."""
    f, words = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            f.update((lang, tuple(found[i : i + n])) for n in (1, 2, 3) for i in range(len(found) - n + 1))
    result = {}
    for (lang, phrase), a in f.items():
        if len(phrase) < 2 or a < min_count:
            continue
        longer = [c for (other, p), c in f.items() if other == lang and c >= min_count and len(p) > len(phrase) and any(p[i : i + len(phrase)] == phrase for i in range(2))]
        if any(100 * c >= 50 * a for c in longer):
            continue
        score, _, left, right = min((10**6 * a * a // (f[lang, phrase[:k]] * f[lang, phrase[k:]]), k, f[lang, phrase[:k]], f[lang, phrase[k:]]) for k in range(1, len(phrase)))
        result.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return {(lang, rank + 1, p.decode(), -a, left, right, words[lang], -s) for lang, all_ in result.items() for rank, (s, a, p, left, right) in enumerate(sorted(all_)[:top])}


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    words = ["New", "york", "city", "é", "the", "of", "San", "Jose", "北京", "x"]
    rows = [(" ".join(rng.choice(words, size=int(rng.integers(0, 40)))) + rng.choice([".", ", new york city!", " San\tJose", "\r\nx"]), str(rng.choice(["en", "fr"]))) for _ in range(150)]
    return rows + [(None, "en"), ("", None), ("New York", None), (" ,.;", "en"), ("a b " * 3000, "de"), ("A b. " * 3000, "de"), ("new york", "en"), ("new york", "en"), ("only", "xx")]


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_match_brute_force(spark, rows, monkeypatch, top):
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 8_000)
    documents = spark.createDataFrame([(k, t, g, "x", 1) for k, (t, g) in enumerate(rows)], "doc_id long, text string, lang string, block string, f int")
    phrases = collocations.stored(collocations.frequent_phrases(documents), "test-phrases")
    found = collocations.collocations(phrases, top)
    assert {tuple(row) for row in found.collect()} == directly(rows, 10, top)


def test_segments_and_collisions_do_not_change_the_counts(rows, monkeypatch):
    import pyarrow as pa

    block = pa.table({"text": [t or "" for t, _ in rows], "lang": [g or "und" for _, g in rows]})

    class Everything:
        """Totals under which every fingerprint looks frequent, as if all had collided."""

        @staticmethod
        def of(keys):
            return np.full(len(keys), 10**6)

    counted = []
    for segment in (16, 1 << 20):
        monkeypatch.setattr(collocations, "SEGMENT", segment)
        counted.append(sorted(map(repr, collocations._frequent(block, Everything, 10).to_pylist())))
    assert counted[0] == counted[1]
    assert repr({"lang": "de", "phrase": "a b a", "f": 2999}) in counted[0]


def test_equal_phrases_share_a_fingerprint_and_others_do_not():
    words = collocations.Words("One two. one  two\tthree, ONE two three four".encode())
    starts, ends = words.phrases(2)
    keys = words.fingerprints(starts, ends, 0).tolist()
    phrases = words.texts(starts, ends).to_pylist()
    assert phrases == ["one two", "one two", "two three", "one two", "two three", "three four"]
    assert len(set(keys)) == len(set(phrases)) == len(set(zip(keys, phrases)))


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**13 + 7, 10**13 + 9, 10**13 + 8), (3, 3, 3), (999_999, 1_000_000, 10**6), (10, 10**15, 10)]
    frame = spark.createDataFrame(rows, "a long, l long, r long")
    found = frame.select("a", "l", "r", collocations.cohesion(frame.a, frame.l, frame.r).alias("score")).collect()
    assert all(row.score == 10**6 * row.a**2 // (row.l * row.r) for row in found)


def test_an_empty_table_gives_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations.collocations(collocations.frequent_phrases(documents)).collect() == []
