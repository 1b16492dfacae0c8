"""Toxicity classifier tests. The "insults" are synthetic nonsense words."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyfit.llm import text_cnn, toxicity
from tallyfit.sources.tables import create_local_dataframe
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df, generate_text

INSULTS = ["grobnik", "zwarf", "plonquist"]


def generate_labeled_examples(n_texts, toxic=INSULTS, clean=("",)):
    rng = random.Random(n_texts)
    labels = [int(n % 4 == 0) for n in range(n_texts)]
    phrases = [rng.choice(toxic if label else clean) for label in labels]
    return [
        f"{generate_text(rng, 20)} {phrase} {generate_text(rng, 20)}"
        for phrase in phrases
    ], labels


def train_model(texts, labels, **options):
    return text_cnn.train(texts, np.array(labels), **options)


def make_labels_df(spark, rows):
    return create_local_dataframe(
        spark, [(*row, 0) for row in rows], "doc_id bigint, toxic int, label int"
    )


def test_classifies_unlabeled_documents_regardless_of_insult_position(spark):
    texts, labels = generate_labeled_examples(600)
    rows = [
        *enumerate(texts),
        (600, f"{generate_text(random.Random(0), 50_000)} zwarf"),
        *EDGE_CASE_ROWS,
    ]
    labels_df = make_labels_df(
        spark, [*enumerate(labels[:400]), (0, 0), (1, None), (None, 1), (9001, 0)]
    )
    docs_df = make_documents_df(spark, rows)
    toxic_ids = {600, *(n for n, label in enumerate(labels) if label)}
    clean_rows = toxicity.drop_toxic(docs_df, labels_df).collect()
    assert Counter(clean_rows) == Counter(
        row for row in docs_df.collect() if row.doc_id not in toxic_ids
    )


def test_wide_filters_learn_word_order():
    phrases = {"toxic": ["sour turnip"], "clean": ["turnip sour", "", "", "", "", ""]}
    model = train_model(*generate_labeled_examples(1500, **phrases))
    texts, labels = generate_labeled_examples(300, **phrases)
    assert np.mean((model.probabilities(pa.array(texts)) >= 0.5) == labels) > 0.98


def test_gradients_match_finite_differences():
    texts, labels = generate_labeled_examples(40)
    model = train_model(texts, labels, steps=3)
    model = text_cnn.TextCnn(
        **{name: w.astype(np.float64) for name, w in vars(model).items()}
    )
    texts = pa.array([*texts[:7], ""])
    indices, _ = text_cnn.get_embedding_indices(texts)
    model.table[indices] = np.random.default_rng(0).normal(
        0, 0.3, (*indices.shape, text_cnn.EMBEDDING_DIM)
    )
    labels = np.array(labels[:8])
    dense_grads, grad_indices, embedding_grads = model.gradients(texts, labels)

    def estimate_gradient(weights, index):
        losses = []
        for delta in (0.001, -0.002):
            weights[index] += delta
            scores = model.probabilities(texts)
            losses.append(-np.log(np.where(labels, scores, 1 - scores)).mean())
        weights[index] += 0.001
        return pytest.approx((losses[0] - losses[1]) / 0.002, abs=2e-4, rel=0.01)

    for weights, gradient in zip(model.dense(), dense_grads, strict=True):
        last_index = tuple(n - 1 for n in weights.shape)
        assert gradient[last_index] == estimate_gradient(weights, last_index)
    assert embedding_grads[
        grad_indices == grad_indices[0], 0
    ].sum() == estimate_gradient(model.table, (grad_indices[0], 0))


def test_score_is_independent_of_other_texts_in_batch():
    model = train_model(*generate_labeled_examples(100), steps=50)
    texts = ["zwarf", "", LONG_TEXT, "ka lo", "", f"{LONG_TEXT} grobnik", "zwarf ka"]
    unbatched_scores = [model.probabilities(pa.array([text]))[0] for text in texts]
    assert model.probabilities(pa.array(texts)) == pytest.approx(
        unbatched_scores, abs=1e-6
    )


def test_calibrates_threshold_per_language(spark):
    groups = [
        ("low", 0.1, 0.3),
        ("high", 0.7, 0.9),
        ("clear", 0.0, 1.0),
        (None, 0.6, 0.8),
    ]
    rows = [
        (lang, score, label)
        for lang, *scores in groups
        for label, score in enumerate(scores)
    ] * 20
    rows += [("rare", 0.2, 1), ("rare", 0.1, 0)]
    scored_rows = [(n, lang, score) for n, (lang, score, _) in enumerate(rows)]
    thresholds_df = toxicity.calibrate_thresholds(
        create_local_dataframe(
            spark, scored_rows, "doc_id bigint, lang string, score double"
        ),
        make_labels_df(spark, [(n, row[2]) for n, row in enumerate(rows)]),
    )
    assert dict(thresholds_df.collect()) == {
        "low": 0.3,
        "high": 0.71,
        "clear": 0.5,
        None: 0.61,
    }


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: len(texts))
    docs_df = make_documents_df(spark, [(n, f"text {n:05d}") for n in range(100)] * 2)
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(100)])
    assert toxicity.fit_classifier(docs_df, labels_df, max_documents=30) == 30
    assert toxicity.fit_classifier(docs_df, labels_df, max_bytes=205) == 20


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_rejects_no_documents_when_labels_are_empty(spark, rows):
    classified_rows = toxicity.classify_toxicity(
        make_documents_df(spark, rows), make_labels_df(spark, [])
    ).collect()
    assert len(classified_rows) == len(rows)
    assert all(0 < row.score < 0.5 and not row.rejected for row in classified_rows)
