"""Toxicity and quality models: accuracy on texts kept apart, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pawledger.llm import quality, toxicity

# Made-up words that stand for insults in the tests.
INSULTS = ["grubnik", "zaffle", "mordwick", "plunket"]


def made_up_documents(count: int, seed: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    syllables = ["ta", "ri", "on", "el", "sha", "mi", "do", "ven", "lu", "bre"]
    texts, toxic = [], []
    for i in range(count):
        found = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(20, 120))]
        bad = i % 3 == 0
        if bad:
            for _ in range(3):
                found[rng.randrange(len(found))] = rng.choice(INSULTS)
        texts.append(" ".join(w + ("." if rng.random() < 0.1 else "") for w in found))
        toxic.append(int(bad))
    return texts, toxic


@pytest.fixture(scope="module")
def model():
    return toxicity.train_model(*made_up_documents(400, 1))


def test_toxicity_separates_unseen_texts(model):
    texts, toxic = made_up_documents(300, 2)
    predicted = model.scores(texts) >= 0.7
    assert np.mean(predicted == np.array(toxic, bool)) > 0.97


def test_gapped_and_padded_insults_are_found(model):
    plain = "ta rion elsha mido ven luta brerion"
    for insult in ("mordwick", "m.o.r.d.w.i.c.k", "m o r d w i c k", "mordxwick", "Mord-Wick!"):
        assert model.scores([f"{plain} {insult} {plain} {insult} {plain}"])[0] > model.scores([plain])[0] + 0.3, insult


def test_toxicity_of_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6), (3, " ", None), (None, "zaffle " * 9000, 7), (None, "x" * 20_000, 8)],
                                 "doc_id long, text string, score int")
    rows = toxicity.score_documents(docs, model).collect()
    assert len(rows) == 5 and all(0 <= r["score"] <= 1 for r in rows)
    assert [r["score"] < 0.5 for r in rows[:4]] == [True, True, True, False]
    assert toxicity.score_documents(docs.limit(0), model).count() == 0
    assert toxicity.train_model([], []) == 0.0 and toxicity.train_model(["a"], [1]) == 1.0
    assert [r["score"] for r in toxicity.score_documents(docs, 0.25).collect()] == [0.25] * 5


def graded_texts(count: int, seed: int) -> tuple[list[str], list[int]]:
    """Texts with a grade from 0 to 2 that tells how many words carry stray signs."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        grade = i % 3
        rows.append((" ".join(rng.choice(["tarion", "elsha", "mido", "ven"]) + ("%%" if rng.random() < 0.4 * (2 - grade) else "")
                              for _ in range(80)), grade))
    return [t for t, _ in rows], [g for _, g in rows]


def test_grades_are_ordered_and_accurate():
    texts, grades = graded_texts(300, 1)
    model = quality.fit_grades(np.array([quality.text_features(t.encode()) for t in texts]), np.array(grades))
    assert list(model.thresholds) == sorted(model.thresholds)
    texts, grades = graded_texts(150, 2)
    p = model.probabilities(np.array([quality.text_features(t.encode()) for t in texts]))
    assert np.allclose(p.sum(axis=1), 1)
    assert np.mean(p.argmax(axis=1) == grades) > 0.9
    assert np.corrcoef(p @ model.grades, grades)[0, 1] > 0.9


def test_grading_odd_rows(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*graded_texts(60, 3)[0], None, "", "x"])], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, i % 3 if i else None) for i in range(60)], "doc_id long, grade int")
    rows = quality.grade_documents(docs, quality.train_grades(docs, ratings)).collect()
    assert len(rows) == 63 and all(0 <= r["expected_grade"] <= 2 and 0 <= r["tail_probability"] <= 1 for r in rows)
    unrated = quality.grade_documents(docs, quality.train_grades(docs, ratings.limit(0))).collect()
    assert all(r["kept"] for r in unrated)
    single = quality.train_grades(docs, ratings.filter("grade = 1"))
    assert {r["expected_grade"] for r in quality.grade_documents(docs, single).collect()} == {1.0}
