import random

import numpy as np
import pyarrow as pa
import pytest

from holdfast.errors import InputError
from holdfast.llm import ordinal, quality, text_features
from holdfast.llm.queries import (
    CLEAN,
    JUNK,
    TOXIC,
    fit_quality_from_labels,
    quality_grades,
)
from holdfast.llm.text_features import N_FEATURES, SparseFeatures, hashed_features
from holdfast.session import create_local_df
from holdfast.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, measure_peak_memory
from tests.support import data_dir, rows


def make_ratings_df(spark, ratings):
    return create_local_df(spark, list(ratings), "doc_id bigint, grade double")


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    matrix = rng.random((20_000, 6)) < 0.4
    true_weights = np.array([2, -1.5, 1, 0, 0, 0])
    true_thresholds = [-1, 0.5, 2]
    levels = np.searchsorted(
        true_thresholds, matrix @ true_weights + rng.logistic(size=len(matrix))
    )
    features = SparseFeatures(*np.nonzero(matrix), np.ones(matrix.sum()))
    columns, weights, thresholds = ordinal.fit(
        [features], levels, penalty=1.0, tolerance=0.05
    )
    assert np.allclose(
        np.bincount(columns, weights, 6), true_weights, atol=0.1
    ) and np.allclose(thresholds, true_thresholds, atol=0.1)


def test_fit_converges_to_local_minimum():
    rng, penalty = np.random.default_rng(2), 0.5
    matrix = (rng.random((600, 300)) < np.linspace(0.005, 0.3, 300)) * rng.choice(
        [1, 4], 300
    )
    levels = np.searchsorted(
        [-2, 0, 3], matrix[:, ::9] @ rng.normal(size=34) + rng.logistic(size=600)
    )
    columns, weights, thresholds = ordinal.fit(
        [SparseFeatures(*np.nonzero(matrix), matrix[matrix > 0])], levels, penalty, 1e-3
    )

    def compute_loss(params: np.ndarray) -> float:
        tail_probs = 1 / (
            1
            + np.exp(
                [-np.inf, *params[300:], np.inf] - (matrix @ params[:300])[:, None]
            )
        )
        return (
            -np.log(-np.diff(tail_probs)[np.arange(600), levels]).sum()
            + penalty * abs(params[:300]).sum()
        )

    fitted = np.append(np.bincount(columns, weights, 300), thresholds)
    assert (
        min(
            compute_loss(fitted + step)
            for step in 1e-4 * np.vstack([np.eye(303), -np.eye(303)])
        )
        > compute_loss(fitted) - 2e-7
    )


def test_model_learns_600_low_quality_marker_words(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=5)) for _ in range(1200)]
    texts = [
        (n, f"{prose(n, 20)} {rng.choice(words[n % 2 :: 2])}") for n in range(14_000)
    ]
    model = quality.fit_quality(
        documents(spark, texts),
        make_ratings_df(spark, [(n, float(n % 2)) for n in range(12_000)]),
    )
    graded_df = model.grade(documents(spark, texts[12_000:]), 1).selectExpr(
        "doc_id % 2 AS grade", "int(keep)"
    )
    (_, bad_keep_rate), (_, good_keep_rate) = rows(
        graded_df.groupBy("grade").avg("keep")
    )
    assert bad_keep_rate < 0.05 and good_keep_rate > 0.95 and len(model.weights) >= 570


def test_quality_grades_match_dense_computation(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    model = fit_quality_from_labels(docs_df, sample_dir)
    actual = rows(quality_grades(spark, sample_dir))
    for (doc_id, text), (actual_doc_id, *values, keep) in zip(
        rows(docs_df, "doc_id", "text"), actual, strict=True
    ):
        features = hashed_features(pa.array([text], pa.string()))
        score = (
            np.bincount(features.columns, features.values, N_FEATURES)[model.columns]
            @ model.weights
        )
        p_not_toxic, p_clean = np.exp(-np.logaddexp(0, model.thresholds - score))
        assert (actual_doc_id, keep) == (doc_id, p_clean >= 0.5) and np.allclose(
            values, [score, p_not_toxic + p_clean, p_clean]
        )


def test_long_text_is_featurized_in_bounded_memory():
    text = pa.array([prose(1, 100_000) * 20])
    features, peak_bytes = measure_peak_memory(lambda: hashed_features(text))
    assert len(features.rows) > 1000 and peak_bytes < 5 * text.nbytes


@pytest.mark.parametrize("step_bytes", [3, 100, 1 << 20])
def test_features_are_independent_of_batching_and_step_size(monkeypatch, step_bytes):
    texts = [*EDGE_CASE_TEXTS, "one", "one one", prose(1, 50)]
    with monkeypatch.context() as patch:
        patch.setattr(text_features, "_STEP_BYTES", step_bytes)
        batched = hashed_features(pa.array(texts, pa.string()))
    for index, text in enumerate(texts):
        single = hashed_features(pa.array([text], pa.string()))
        row_mask = batched.rows == index
        assert sorted(zip(single.columns, single.values)) == sorted(
            zip(batched.columns[row_mask], batched.values[row_mask])
        )


def test_features_distinguish_similar_words_and_ignore_case():
    def get_word_features(word: str) -> frozenset[int]:
        features = hashed_features(pa.array([word]))
        return frozenset(features.columns[features.values == 1].tolist())

    words = [
        "brightness",
        "crightnes",
        "international",
        "internationex",
        "internation",
        "inter",
        "interna",
    ]
    assert len(set(map(get_word_features, words))) == len(words)
    assert not get_word_features("brightness") & get_word_features("crightnes")
    assert (
        len(get_word_features("international") & get_word_features("internationex"))
        == 2
    )
    assert get_word_features("INTERNATIONAL") == get_word_features("international")


def test_held_out_documents_are_graded_accurately(spark):
    dataset_dir = data_dir("sf0.1")
    docs_df = read_table(spark, dataset_dir, "documents")
    model = fit_quality_from_labels(docs_df.where("doc_id % 4 != 0"), dataset_dir)
    graded_df = model.grade(docs_df.where("doc_id % 4 = 0"), CLEAN).join(
        read_table(spark, dataset_dir, "labels"), "doc_id"
    )
    by_grade = graded_df.selectExpr(
        "(1 - toxic) * (1 + quality) AS grade", "int(keep)", "expected_grade"
    ).groupBy("grade")
    (
        (_, toxic_keep_rate, toxic_grade),
        (_, junk_keep_rate, junk_grade),
        (_, clean_keep_rate, clean_grade),
    ) = rows(by_grade.avg("keep", "expected_grade"))
    assert junk_keep_rate < 0.02 and toxic_keep_rate < 0.05 and clean_keep_rate > 0.98
    assert (
        abs(junk_grade - JUNK) < 0.2
        and abs(toxic_grade - TOXIC) < 0.3
        and abs(clean_grade - CLEAN) < 0.1
    )


def test_model_learns_arbitrary_grade_scale_and_scores_full_text(spark):
    marker_words = {1.0: "dreadful", 2.5: "passable", 4.0: "decent", 5.0: "splendid"}
    grades = {n: list(marker_words)[n % 4] for n in range(200)}
    docs_df = documents(
        spark,
        [
            *[
                (n, f"{prose(n, 10)} {marker_words[grade]}")
                for n, grade in grades.items()
            ],
            (None, None),
        ],
    )
    ratings_df = make_ratings_df(
        spark, [*grades.items(), (0, 1.0), (1, None), (None, 3.0), (999, 3.0)]
    )
    model = quality.fit_quality(docs_df, ratings_df, max_examples=150)
    refit_model = quality.fit_quality(
        docs_df.union(docs_df).repartition(5), ratings_df, max_examples=150
    )
    assert (np.diff(model.thresholds) > 0).all() and (
        model.weights == refit_model.weights
    ).all()

    long_texts = [
        f"{prose(300, 10)} " * 20_000 + marker for marker in marker_words.values()
    ]
    unseen_df = documents(spark, enumerate([*long_texts, *EDGE_CASE_TEXTS]))
    graded_rows = rows(
        model.grade(unseen_df, 4),
        "doc_id",
        "expected_grade",
        "tail_probability",
        "keep",
    )
    assert np.allclose(
        [expected_grade for _, expected_grade, _, _ in graded_rows[:4]],
        list(marker_words),
        atol=0.3,
    )
    assert all(
        0 <= tail_prob <= 1 and keep == (tail_prob >= 0.5)
        for _, _, tail_prob, keep in graded_rows
    )
    selected_df = model.select(unseen_df, 4)
    assert selected_df.dtypes == unseen_df.dtypes and rows(selected_df, "doc_id") == [
        (doc_id,) for doc_id, *_, keep in graded_rows if keep
    ]


@pytest.mark.parametrize("given, expected", [([], None), ([(0, 0.0), (1, 0.0)], 0.0)])
def test_keeps_all_documents_with_empty_or_single_class_ratings(spark, given, expected):
    docs_df = documents(spark, enumerate(["a", None]))
    graded_df = quality.fit_quality(docs_df, make_ratings_df(spark, given)).grade(
        docs_df, 2
    )
    assert rows(graded_df, "expected_grade", "keep") == [(expected, True)] * 2


def test_rejects_continuous_scores_as_grades(spark):
    with pytest.raises(InputError, match="40 different grades"):
        quality.fit_quality(
            documents(spark, enumerate("a" * 40)),
            make_ratings_df(spark, [(n, n / 7) for n in range(40)]),
        )
