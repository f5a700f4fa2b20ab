"""Tests for the toxicity classifier. All abusive texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dipstick.llm.boosting import BoostedTrees, Isotonic
from dipstick.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from dipstick.llm.toxicity_features import FEATURES, WordBatch
from tests.llm.corpora import (
    collect_row_counts,
    make_edge_case_rows,
    generate_text,
    create_documents_df,
)


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs in which every fifth text is toxic.

    Toxic texts contain either known insults or made-up words that can only be learned from the labels.
    """
    rng, samples = random.Random(seed), []
    for index in range(count):
        words = generate_text(rng, rng.randint(30, 200)).split()
        for _ in range((2 + len(words) // 50) * (index % 5 == 0)):
            toxic_word = (
                rng.choice(["idiot", "Sc*um!", "m0ron"])
                if index % 10
                else f"grokk{generate_text(rng, 1)}"
            )
            words.insert(rng.randrange(len(words)), toxic_word)
        samples.append((" ".join(words), int(index % 5 == 0)))
    return samples


def create_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(1, 600))
    labels_df = create_labels_df(
        spark,
        [
            *enumerate(labels, 100),
            (100, 1),
            (1, 0),
            (2, None),
            (None, 1),
            (5, 0),
            (9999, 1),
        ],
    )
    return fit_toxicity(
        create_documents_df(spark, [*enumerate(texts, 100), *make_edge_case_rows()]),
        labels_df,
    )


def test_scores_are_accurate_and_calibrated_on_unseen_texts(model):
    texts, labels = zip(*generate_labelled_texts(2, 500))
    scores = model.scores(pa.array(texts))
    assert np.mean((scores >= 0.5) == labels) >= 0.99
    assert abs(scores.mean() - 0.2) < 0.02


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    docs_df = create_documents_df(
        spark, [*make_edge_case_rows(), (50, generate_labelled_texts(3, 1)[0][0])]
    )
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == len(make_edge_case_rows()) + 1
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.5) == (row.doc_id == 50)
        for row in scores
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_row_counts(filtered_df, "doc_id", "text", "score") == Counter(
        (*row, "theirs") for row in make_edge_case_rows()
    )


def test_features_match_hand_computed_values():
    toxic, pronoun_only, empty = WordBatch(
        pa.array(["YOU are an 1d1ot! one two three stupid", "you", ""])
    ).features({})
    assert np.expm1(toxic[:2]) == pytest.approx([8, 2])
    assert {name: 8 * rate for name, rate in zip(FEATURES[2:], toxic[2:]) if rate} == {
        "insult_density": 2,
        "second_person_density": 1,
        "second_person_proximity": 1,
        "capitals_rate": 1,
        "exclamation_rate": 1,
        "punctuation_rate": 1,
        "obfuscation_rate": 1,
    }
    assert pronoun_only[FEATURES.index("second_person_density")] == 1
    assert not empty.any()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    trees = BoostedTrees.fit(features[:2000], labels[:2000], trees=30, depth=2)
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.97


def test_isotonic_calibration_pools_violators_and_ties():
    calibrator = Isotonic.fit(
        np.array([1.0, 2, 3, 4, 4, 6]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert calibrator(np.array([0, 1.5, 3, 5, 9])).tolist() == [0, 0.25, 0.5, 0.75, 1]


def test_empty_training_data_yields_zero_scores(spark):
    empty_model = fit_toxicity(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert empty_model.scores(pa.array(["", "you idiot"])).tolist() == [0, 0]
    assert score_toxicity(create_documents_df(spark, []), empty_model).count() == 0
