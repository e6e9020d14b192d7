import os

import numpy as np
import pytest

from tidecast.llm import language, quality, queries

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("query,label,least", [(queries.toxicity_scores, "toxic", 0.9), (queries.quality_scores, "quality", 0.9)])
def test_held_out_accuracy(spark, query, label, least):
    labels = spark.read.parquet(f"{TABLES}/labels.parquet").select("doc_id", label)
    found = query(spark, TABLES).join(labels, "doc_id").where("held_out").toPandas()
    assert (found.predicted == found[label]).mean() >= least
    assert found.score.between(0, 1).all()


def test_held_out_languages(spark):
    docs = spark.read.parquet(f"{TABLES}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, TABLES).join(docs, "doc_id").where("held_out").toPandas()
    assert (found.lang_pred == found.lang).mean() >= 0.95


def test_columns_give_the_same_as_one_pass():
    random = np.random.default_rng(1)
    factors, moves = random.random((50, 3)) + 0.1, random.random((3, 3)) + 0.1
    begins = np.zeros(50, bool)
    begins[[0, 1, 20, 21, 40]] = True
    found = language.forward_backward(factors, moves, begins)
    for first, last in zip(np.flatnonzero(begins), [*np.flatnonzero(begins)[1:], 50], strict=True):
        ahead, back = [factors[first]], [np.ones(3)]
        for t in range(first + 1, last):
            ahead.append(ahead[-1] @ moves * factors[t])
        for t in range(last - 1, first, -1):
            back.append(moves @ (factors[t] * back[-1]))
        both = np.array(ahead) * np.array(back[::-1])
        assert np.allclose(found[first:last], both / both.sum(1, keepdims=True))


def test_texts_without_letters_are_undetermined(spark):
    model = language.LanguageModel(["en"], np.zeros((1 << language.FEATURE_BITS, 1)), np.ones((1, 1)))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "a"), (4, "a")], "doc_id long, text string")
    assert sorted((r.doc_id, r.language) for r in language.predict(docs, model).collect()) == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]


def test_quality_gradients_match_small_steps():
    random = np.random.default_rng(4)
    model, firsts, labels = quality.QualityModel(), np.array([0, 2, 3, 7]), np.array([1.0, 0.0, 1.0])
    features = random.normal(size=(7, quality.FEATURES))

    def loss():
        score = model.forward(features, firsts)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, slope in model.gradients(features, firsts, labels).items():
        part = model.parts[name]
        at = tuple(int(random.integers(size)) for size in part.shape)
        before, step = part[at], 1e-5
        part[at] = before + step
        above = loss()
        part[at] = before - step
        assert slope[at] == pytest.approx((above - loss()) / (2 * step), rel=1e-4, abs=1e-8), name
        part[at] = before


def test_quality_of_odd_rows_does_not_depend_on_other_columns_or_rows(spark):
    model = quality.QualityModel()
    texts = [None, "", "word", "word", "long text. " * 200_000, "\n\t"]
    docs = spark.createDataFrame([([n], t, "old") for n, t in enumerate(texts)], "ids array<int>, text string, score string")
    found = {row.ids[0]: row.score for row in quality.score(docs, model).collect()}
    alone = {n: quality.score(docs.where(f"ids[0] = {n}"), model).first().score for n in (0, 4)}
    assert len(found) == len(texts) and all(0 <= value <= 1 for value in found.values())
    assert found[0] == found[1] and found[2] == found[3]
    assert found[0] == pytest.approx(alone[0]) and found[4] == pytest.approx(alone[4])
    assert quality.score(docs.limit(0), model).count() == 0
