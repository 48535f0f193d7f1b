"""The corpus pipeline from end to end over a small made-up corpus."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "lo", "mi")]
EXTRA = "doc_id long, text string, lang string, source string, n_chars long, copy string, again int, leak string, _host string, _kept int"


def write(spark, folder, rows, items):
    documents = spark.createDataFrame([(i, t, "en", s, len(t or ""), "c", 1, "l", "h", 2) for i, t, s in rows], EXTRA)
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_keep_what_they_should(spark, tmp_path):
    rng = np.random.default_rng(2)

    def prose(lines=8):
        return "\n".join(" ".join(rng.choice(WORDS, size=20)) for _ in range(lines))

    article, item = prose(20), " ".join(rng.choice(WORDS, size=30))
    rows = [(k, f"{prose()}\nsubscribe to our weekly letter for more of the same", "site") for k in range(60)]
    # Five near copies of one article, which differ in their last line.
    rows += [(100 + k, f"{article}\nposted {k}", "site") for k in range(5)]
    rows += [(200, f"{prose()}\n{item}\n{prose()}", "other"), (201, None, None), (202, "", "site"), (None, prose(), None), (None, prose(), None), (7, rows[7][1], "site")]
    write(spark, str(tmp_path), rows, [(1, item)])
    docs = corpus_pipeline.table(spark, str(tmp_path), "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test-stage")
        assert after.columns == docs.columns, name
        docs = after
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {*range(60), 100, None} and docs.count() == 63
    assert kept[100].text == f"{article}\nposted 0"
    assert all("subscribe" not in kept[k].text and kept[k].n_chars == len(kept[k].text) for k in range(60))
    assert (kept[3].copy, kept[3].again, kept[3].leak, kept[3]._host, kept[3]._kept) == ("c", 1, "l", "h", 2)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(kept) and len(packed) == 63


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    write(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
