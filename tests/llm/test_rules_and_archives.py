"""Quality rules on documents they were not learned from, their statistics, and archives read back record by record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter

import numpy as np

from octetflow.llm import quality_rules, warc
from octetflow.llm.storage import run_folder


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_a_direct_count(spark):
    texts = [None, "", " \n ", "one", "a b c a b c", "a a a a a", "x y z\nx y z\n\n\nq", "é😀 | # é😀 | #", "a b c d a b c e a b", "w " * 5000]
    frame = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_words int")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in quality_rules.with_statistics(frame).select("doc_id", *names).collect():
        assert tuple(row)[1:] == statistics(texts[row.doc_id])


def prose(rng, junk):
    words = ["".join(rng.choice(list("abcdefghijklmnop"), size=int(rng.integers(2, 9)))) for _ in range(int(rng.integers(60, 120)))]
    return " ".join(w + "###" if junk and rng.random() < 0.5 else w for w in words)


def test_rules_hold_on_documents_they_have_not_seen(spark):
    rng = np.random.default_rng(2)
    rows = [(k, prose(rng, k % 4 == 0)) for k in range(400)] + [(400, None), (401, "short")]
    labels = [(k, int(k % 4 != 0), 0) for k in range(200)] + [(401, None, 0), (999, 0, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = quality_rules.quality_verdicts(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    kept = {r.doc_id: r.kept for r in found}
    unseen = [kept[k] == (k % 4 != 0) for k in range(200, 400)]
    assert np.mean(unseen) > 0.97 and not kept[400] and not kept[401]


def test_without_labels_only_the_base_test_counts(spark):
    documents = spark.createDataFrame([(1, " ".join(f"w{k}" for k in range(60))), (2, "short")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.doc_id: r.kept for r in quality_rules.quality_verdicts(documents, labels).collect()} == {1: True, 2: False}


def test_archives_come_back_record_by_record(spark, tmp_path):
    payloads = [b"", b"<html>\r\n\r\nWARC/1.1\r\n</html>", "é".encode() * 70_000, b"same", b"same"]
    pages = spark.createDataFrame([(k, bytearray(p)) for k, p in enumerate(payloads)], "page_id long, payload binary")
    typed = sorted(warc.with_revisits(pages, "page_id", "payload").collect(), key=lambda r: r.page_id)
    assert [r.payload_digest for r in typed] == [base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads]
    assert [(r.record_type, r.refers_to) for r in typed] == [("response", None)] * 4 + [("revisit", 3)]
    stream = b"".join(
        warc.record_bytes(r.record_type, f"urn:page:{r.page_id}", "http://x.example/\n", r.payload_digest, r.payload_bytes, bytes(r.payload), None) for r in typed
    )
    whole = zlib.compressobj(wbits=31)
    (tmp_path / "one.warc.gz").write_bytes(whole.compress(stream) + whole.flush())
    index = warc.normalise(spark.createDataFrame([(str(tmp_path / "one.warc.gz"),)], "archive string"))
    assert index.count() == 5 and index.where("offset = 0").count() == 1
    back = {r.record_id: r for r in warc.read_records(index).collect()}
    for k, payload in enumerate(payloads):
        row = back[f"urn:page:{k}"]
        assert row.payload_bytes == len(payload) and bytes(row.payload) == (b"" if k == 4 else payload)
    assert warc.normalise(spark.createDataFrame([], "archive string")).count() == 0
    assert run_folder(spark, "x") != run_folder(spark, "x")
