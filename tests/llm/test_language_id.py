"""Language identification: held-out accuracy on texts made of each language's commonest words, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from octetflow.llm import language_id

COMMON = {
    "en": "the of and to in is was that for with as his they be at have this from or had by word but what some we can out other were all there when",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei",
    "nl": "de het een van en in is dat op te zijn met voor niet aan er om ook als dan maar bij uit nog worden door naar heeft hij wordt over",
    "fr": "le de un être et à il avoir ne je son que se qui ce dans en du elle au pour pas vous par sur faire plus dire me on mon lui nous",
    "es": "el la de que y a en un ser se no haber por con su para como estar tener le lo todo pero más hacer o poder decir este ir otro ese",
}


def texts(seed, count):
    rng = np.random.default_rng(seed)
    return [(" ".join(rng.choice(words.split(), size=int(rng.integers(12, 60)))), lang) for lang, words in COMMON.items() for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(k, text, lang) for k, (text, lang) in enumerate(texts(1, 40))] + [(None, None, "en"), (900, "no label", None), (901, "", "de"), (901, "", "de")]
    return language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_families_come_first_and_pairs_within_them(model):
    assert model.families == {"germanic": ["de", "en", "nl"], "romance": ["es", "fr"]}
    assert set(model.lines) == {("de", "en"), ("de", "nl"), ("en", "nl"), ("es", "fr")}


def test_unseen_texts_get_their_language(spark, model):
    rows = texts(2, 60)
    found = language_id.identify(spark.createDataFrame(rows, "text string, lang string"), model).collect()
    assert len(found) == len(rows)
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts_have_defined_answers(spark, model):
    rows = [(1, None, 5), (2, "", 5), (3, " 12 !?\n", 5), (None, "THE AND OF THAT WAS WITH", 5), (4, "der die und " * 200_000, 5), (4, "x", 5)]
    found = language_id.identify(spark.createDataFrame(rows, "doc_id long, text string, score int"), model).collect()
    assert [r.lang_pred for r in found[:5]] == ["und", "und", "und", "en", "de"]
    assert [r.score for r in found[:3]] == [0, 0, 0]
    assert found[5].lang_pred in COMMON
    assert language_id.identify(spark.createDataFrame([], "text string"), model).collect() == []


def test_nothing_to_learn_from(spark):
    empty = language_id.train(spark.createDataFrame([("a text", None)], "text string, lang string"))
    assert [tuple(r) for r in language_id.identify(spark.createDataFrame([("a text",)], "text string"), empty).collect()] == [("a text", "und", 0.0)]


def test_letter_groups_do_not_depend_on_segments(monkeypatch):
    text = "Größe and naïve, 12 words; " * 30
    whole = language_id.letter_groups(text)
    for segment in (5, 64, len(text.encode())):
        monkeypatch.setattr(language_id, "SEGMENT", segment)
        assert (language_id.letter_groups(text) == whole).all()


def test_a_separating_line_is_found():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(200, 20)).astype(np.float32)
    side = np.where(rows[:, 0] - 2 * rows[:, 3] + 0.5 > 0, 1.0, -1.0)
    line = language_id.separating_line(rows, side)
    assert np.mean(np.sign(rows @ line[:-1] + line[-1]) == side) > 0.96
