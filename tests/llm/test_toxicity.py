import random
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest

from spreadscan.llm import queries, toxicity
from spreadscan.llm.text_cnn import TextCnn, embedding_indices
from spreadscan.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate,
    calibrated_score,
    score_toxicity,
)
from spreadscan.llm.words import Words
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows
from tests.support import frame, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def encode_texts(texts):
    return embedding_indices(Words.of(pa.array(texts)))


def embed_phrase(seed, phrase):
    return f"{generate_text(seed, 8)} {phrase} {generate_text(-seed - 10**6, 8)}"


@pytest.fixture(scope="module")
def network():
    """Return a text CNN trained to detect the synthetic toxic word ``zork``."""
    labels = np.arange(200) % 2
    return TextCnn.fit(
        encode_texts(
            [embed_phrase(n, "zork" * label) for n, label in enumerate(labels)]
        ),
        labels,
    )


def test_detects_toxic_word_at_either_end_of_long_text(network):
    long_text = generate_text(1, 30) * 5000
    clean_logit, prefix_logit, suffix_logit, empty_logit = network.logits(
        encode_texts([long_text, f"Zork! {long_text}", f"{long_text} ZORK", ""])
    )
    assert max(clean_logit, empty_logit) < 0 < min(prefix_logit, suffix_logit)


def test_logits_are_independent_of_batching(network):
    texts = ["", "zork", "", generate_text(1, 40_000), "a", "zork zork"]
    unbatched_logits = [network.logits(encode_texts([text]))[0] for text in texts]
    assert np.allclose(network.logits(encode_texts(texts)), unbatched_logits, atol=1e-5)


def test_wider_filters_learn_word_order():
    labels = np.arange(3000) % 2
    texts = [
        embed_phrase(n, ("zork you", "you zork")[label])
        for n, label in enumerate(labels)
    ]
    model = TextCnn.fit(encode_texts(texts[:2500]), labels[:2500])
    assert (
        np.mean((model.logits(encode_texts(texts[2500:])) > 0) == labels[2500:]) > 0.95
    )


def test_gradients_match_finite_differences(network):
    float64_model = TextCnn(*(weights.astype(float) for weights in astuple(network)))
    inputs = encode_texts([embed_phrase(1, "zork"), embed_phrase(2, "")])
    labels = np.array([0, 1])
    dense_grads, row_indices, row_grads = float64_model.gradients(inputs, labels)
    embedding_grads = np.zeros_like(float64_model.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)
    for weights, grads in zip(
        vars(float64_model).values(), [embedding_grads, *dense_grads], strict=True
    ):
        max_grad_index = np.unravel_index(np.abs(grads).argmax(), grads.shape)
        losses = []
        for step in (1e-3, -2e-3, 1e-3):
            weights[max_grad_index] += step
            losses.append(
                np.logaddexp(0, (1 - 2 * labels) * float64_model.logits(inputs)).mean()
            )
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            grads[max_grad_index], rel=0.02
        )


def test_calibrated_thresholds_separate_classes_per_language(spark):
    rng = random.Random(0)
    midpoints = {"en": -3, "de": 3}
    rows = [
        (language, toxic, midpoint + rng.gauss(2 * toxic - 1, 0.2))
        for language, midpoint in midpoints.items()
        for toxic in [False, True] * 300
    ]
    labelled_df = frame(spark, "language string, toxic boolean, logit double", rows)
    thresholds = calibrate(labelled_df)
    assert all(
        abs(thresholds[language] - midpoint) < 0.6
        for language, midpoint in midpoints.items()
    )
    assert (
        labelled_df.filter(
            (calibrated_score(thresholds) >= DEFAULT_THRESHOLD) != labelled_df.toxic
        ).count()
        <= 6
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(100 + n, embed_phrase(n, "zork" * (n % 2))) for n in range(120)],
        (None, "zork"),
    ]
    labels = [
        (None, 1),
        (5, None),
        (1, 0),
        (999, 1),
        (101, 0),
        *[(100 + n, n % 2) for n in range(100)] * 2,
    ]
    scored_rows = collect_sorted_rows(
        score_toxicity(
            documents(spark, rows, "score logit toxic"),
            frame(spark, LABELS_SCHEMA, labels),
        )
    )
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= DEFAULT_THRESHOLD)
        for *_, score, predicted in scored_rows
    )
    predictions_by_id = {doc_id: predicted for doc_id, *_, predicted in scored_rows}
    assert [predictions_by_id[doc_id] for doc_id in (1, 2, *range(200, 220))] == [
        0,
        0,
        *[0, 1] * 10,
    ]


def test_heavily_duplicated_toxic_text_does_not_dominate_training(spark):
    rows = [
        (n, embed_phrase(n, "zork" * (n % 2)) if n < 220 else "you blarg")
        for n in range(20_000)
    ]
    labels = [(n, n % 2 if n < 200 else 1) for n, _ in rows if n not in range(200, 220)]
    scored_df = score_toxicity(
        documents(spark, rows), frame(spark, LABELS_SCHEMA, labels), sample_docs=100
    )
    unlabelled_df = scored_df.filter("doc_id BETWEEN 200 AND 219")
    assert collect_sorted_rows(unlabelled_df, "doc_id", "predicted") == [
        (n, n % 2) for n in range(200, 220)
    ]


def test_calibration_uses_each_labelled_text_outside_training_sample_once(
    spark, monkeypatch
):
    class_counts = []

    def calibrate_spy(labelled_df, cutoff):
        class_counts.extend(collect_sorted_rows(labelled_df.groupBy("toxic").count()))
        return calibrate(labelled_df, cutoff)

    monkeypatch.setattr(toxicity, "calibrate", calibrate_spy)
    # Each synthetic text is duplicated under two document IDs.
    rows = [(n, embed_phrase(n % 400, "zork" * (n % 2))) for n in range(800)]
    score_toxicity(
        documents(spark, rows),
        frame(spark, LABELS_SCHEMA, [(n, n % 2) for n, _ in rows]),
        sample_docs=30,
    )
    assert class_counts == [(False, 170), (True, 170)]


def test_handles_empty_tables(spark):
    assert (
        score_toxicity(
            documents(spark, []), frame(spark, LABELS_SCHEMA, [(1, 1)])
        ).collect()
        == []
    )
    assert set(
        collect_sorted_rows(
            score_toxicity(
                documents(spark, EDGE_CASE_ROWS), frame(spark, LABELS_SCHEMA, [])
            ),
            "predicted",
        )
    ) == {(0,)}


def test_query_f1_score_on_held_out_split(spark, data_root):
    labels_by_id = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_rows(data_root, "labels", "sf0.1")
    }
    held_out_df = queries.toxicity_scores(spark, str(data_root / "sf0.1")).filter(
        "held_out"
    )
    pairs = np.array(
        [
            (labels_by_id[doc_id], predicted)
            for doc_id, predicted in collect_sorted_rows(
                held_out_df, "doc_id", "predicted"
            )
            if doc_id in labels_by_id
        ]
    )
    assert 2 * pairs.all(1).sum() / pairs.sum() > 0.88
