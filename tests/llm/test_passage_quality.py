"""Quality scores on made-up documents whose labels depend on some of their passages."""

import random

import numpy as np
import pytest

from tests.llm.made_up import SCHEMA
from thermograde.llm import passage_quality
from thermograde.llm.passage_quality import PassageModel, encode


def labelled_documents(count, seed):
    """Made-up texts; those with label 0 have one passage of signs among ordinary ones."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randint(2, 8)))
    out = []
    for i in range(count):
        passages = [" ".join(word() for _ in range(90)) for _ in range(draw.randint(1, 6))]
        if i % 2 == 0:
            passages[draw.randrange(len(passages))] = " ".join(word() + "###" for _ in range(90))
        out.append((i, "\n".join(passages), i % 2))
    return out


@pytest.fixture(scope="module")
def model():
    known = labelled_documents(300, 1)
    model = PassageModel()
    model.fit([encode(text.encode()) for _, text, _ in known], np.array([float(label) for *_, label in known]))
    return model


def test_held_out_documents_are_told_apart(spark, model):
    others = labelled_documents(200, 2)
    table = spark.createDataFrame(others, "doc_id long, text string, label int")
    scores = {r["doc_id"]: r["score"] for r in passage_quality.score_quality(table, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (label == 1) for i, _, label in others]) >= 0.95


def test_attention_finds_the_passage_that_decides(model):
    draw = random.Random(3)
    text = " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(500))
    bad = text[:1_536] + ("zz### " * 86)[:512] + text[2_048:]
    weights = model._forward(passage_quality._features(encode(bad.encode())), np.array([0]))[1][3]
    assert weights.argmax() == 3 and weights.sum() == pytest.approx(1, abs=1e-5)


def test_the_gradient_fits_small_changes(model):
    x = np.random.default_rng(0).random((7, passage_quality.WIDTH)) / 9
    firsts, labels = np.array([0, 3, 4]), np.array([1.0, 0, 1])
    small = PassageModel(width=4)
    draw = np.random.default_rng(1)
    small.weights = {name: draw.standard_normal(w.shape) / 3 for name, w in small.weights.items()}

    def loss():
        scores = small._forward(x, firsts)[0]
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    slopes = small._gradient(x, firsts, labels)
    for name, w in small.weights.items():
        place = tuple(np.array(w.shape) // 2)
        before = w[place]
        w[place] = before + 1e-5
        above = loss()
        w[place] = before - 1e-5
        below = loss()
        w[place] = before
        assert slopes[name][place] == pytest.approx((above - below) / 2e-5, rel=1e-2, abs=1e-6), name


def test_passages_cover_whole_texts():
    text = ("ab, " * 5_000).encode()
    assert (encode(text) == encode(text, portion=1_024)).all()
    assert encode(text)[:, :-3].sum() == len(text) - 1
    assert encode(b"").shape == encode(b"a").shape == (1, passage_quality.WIDTH)


def test_odd_rows_and_missing_labels(spark, docs, rows, model):
    found = passage_quality.score_quality(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    by_id = {}
    for r in found:
        by_id.setdefault(r["doc_id"], set()).add(r["score"])
    assert all(len(scores) == 1 for scores in by_id.values())
    labels = spark.createDataFrame([(1, None), (2, 0), (2, 1), (None, 1)], "doc_id long, quality int")
    unfitted = passage_quality.fit_quality(docs, labels)
    assert {r["score"] for r in passage_quality.score_quality(docs, unfitted).collect()} == {0.5}
    assert passage_quality.score_quality(spark.createDataFrame([], SCHEMA), model).count() == 0
    # One known document is enough to fit.
    passage_quality.fit_quality(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
