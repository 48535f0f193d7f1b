"""Fill-in-the-middle texts against a direct version, with odd rows, tiny pieces and repeated rows."""

from __future__ import annotations

import hashlib
import re

import pytest

from octetflow.llm import fill_in_middle


def directly(doc_id, text):
    """The row and the output text, worked out on the whole text."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    n = len(units)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form = "spm" if h4 % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        form, output = "plain", text
    sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
    sha = [hashlib.sha256(t.encode()).hexdigest() for t in (output, text)]
    return (doc_id, n, form, *sizes, *sha), (doc_id, form, output)


@pytest.fixture(scope="module")
def rows():
    odd = [None, "", " ", "<", "a<P", "a <P> b", "<S", "x<S<P<M<", "Größe 北京\n\n123", "a" * 5000, "é" * 3000, "word " * 40_000, "b" * 200_000, "tie", "tie", "\x00b"]
    plain = [f"Text {k}, with some words; and <{k} signs." for k in range(60)]
    return [(k, t) for k, t in enumerate(odd + plain)] + [(None, "no id"), (None, "no id"), (None, None), (7, "again"), (7, "again"), (7, "again")]


def test_digests_match_the_direct_version(spark, rows):
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, form string, n int").repartition(3)
    found = [tuple(row) for row in fill_in_middle.round_trips(documents).collect()]
    assert sorted(found, key=repr) == sorted((directly(*row)[0] for row in rows), key=repr)
    outputs = [tuple(row) for row in fill_in_middle.training_texts(documents).collect()]
    assert sorted(outputs, key=repr) == sorted((directly(*row)[1] for row in rows), key=repr)


@pytest.mark.parametrize("piece_bytes", [1, 2, 5, 64])
def test_pieces_of_any_size_give_the_same_output_and_come_apart_again(rows, monkeypatch, piece_bytes):
    monkeypatch.setattr(fill_in_middle, "PIECE_BYTES", piece_bytes)
    for doc_id, text in rows:
        if len(text or "") > 4000:
            continue
        (_, head), *pieces = fill_in_middle.output_pieces((doc_id, (text or "").encode()), 0, 1)
        expected, (_, form, output) = directly(doc_id, text)
        assert head == expected[:5]
        assert b"".join(piece for _, piece in pieces).decode() == output
        single = [output.encode()[k : k + piece_bytes] for k in range(0, len(output.encode()), piece_bytes)]
        parts = {0: b"", 1: b"", 2: b""}
        for part, piece in fill_in_middle.text_parts(form, single):
            parts[part] += piece
        assert b"".join(parts.values()).decode() == (text or "")


def test_an_empty_table_gives_no_rows(spark):
    assert fill_in_middle.round_trips(spark.createDataFrame([], "doc_id long, text string")).collect() == []
