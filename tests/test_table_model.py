"""Tests for the correctness and computational cost of ``TableModel``. All weights and texts are synthetic."""

import json
import random
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from holdfast.models import next_token
from holdfast.models.checkpoints import CallerCheckpoints
from holdfast.models.decoding import draw, sample_tokens, token_probabilities
from holdfast.models.next_token import TableModel
from holdfast.operators.generation import GREEDY, GenerationSettings
from holdfast.operators.next_tokens import predict_labels, compute_text_metrics
from holdfast.session import create_local_df
from tests.fake_models import DenseModel
from tests.odd_tables import tokenizer_file
from tests.support import rows

MERGES = [("a", "b"), ("Ġ", "a"), ("ab", "c")]
TOKENS = ["a", "b", "c", "d", "Ġ", "ab", "Ġa", "abc", "<|end|>", "<|begin|>"]
TEXTS = ["", " ", "a", "abc ab\n", "d dab é ", "b a c d abc " * 9, "c"]


def make_model_tables(weights: list[tuple]) -> dict:
    columns = ("run", "scope", "source", "token", "weight")
    return {
        "next_token_weights": [
            dict(zip(columns, ("qa", *weight))) for weight in weights
        ],
        "subword_tokenizers": [{"run": "qa", "tokenizer_json": tokenizer_file(MERGES)}],
    }


def make_model_arrow_table(weights: list[tuple]) -> pa.Table:
    return pa.concat_tables(
        map(pa.Table.from_pylist, make_model_tables(weights).values()),
        promote_options="default",
    )


def random_weights(seed: int, unit: int = 100) -> list[tuple]:
    """Generate weights with few distinct values so that logits often tie.

    ``seed`` also sets the number of tokens that have ``seen`` weights.
    """
    rng = random.Random(seed)
    weight_keys = [
        *product(["bias"], [""], TOKENS),
        *rng.sample(list(product(["last"], TOKENS, TOKENS)), 40),
        *product(["seen"], rng.sample(TOKENS, 7), rng.sample(TOKENS, seed)),
    ]
    return [(*key, unit * rng.randint(-3, 3)) for key in weight_keys]


@pytest.mark.parametrize(
    "seed, logits_per_step", list(product([0, 4, 10], [1, 24, 1000, 1 << 17]))
)
def test_label_losses_match_dense_model_for_any_block_size(
    monkeypatch, seed, logits_per_step
):
    monkeypatch.setattr(next_token, "_LOGITS_PER_STEP", logits_per_step)
    weights = random_weights(seed)
    labels = ["a", "", "d d abc d", "a b", "é"]
    actual = TableModel(make_model_arrow_table(weights)).label_losses(
        TEXTS, [labels] * len(TEXTS)
    )
    dense = DenseModel(make_model_tables(weights), "qa")
    np.testing.assert_allclose(
        actual,
        [[-dense.likelihood(text, label) for label in labels] for text in TEXTS],
        1e-9,
    )


def test_predict_labels_encodes_prompt_once_and_breaks_ties_by_label_order(spark):
    class EncodeOnceModel(TableModel):
        has_read = False

        def encode(self, prompt):
            if "question" in prompt:
                if self.has_read:
                    raise RuntimeError("the prompt was encoded again")
                self.has_read = True
            return super().encode(prompt)

    model_table = make_model_arrow_table(
        [("seen", "q", "c", 200), ("seen", "q", "b", 200)]
    )
    schema = "example_id bigint, prompt string, labels array<string>"
    prompts = create_local_df(spark, [(1, "question", ["d", "c", "b"])], schema)
    assert rows(
        predict_labels(
            prompts, CallerCheckpoints({"qa": lambda: EncodeOnceModel(model_table)})
        ),
        "answer",
    ) == [("c",)]


def test_long_texts_are_scored_in_separate_batches_without_truncation():
    def get_text_and_batch_sizes(_, batch):
        return pa.array([[len(text), len(batch)] for text in batch.to_pylist()])

    texts = pa.array(["a" * 2_000_000, "b" * 700_000, "c" * 700_000, "d", "e"])
    expected = [[2_000_000, 1], [700_000, 1], [700_000, 1], [1, 2], [1, 2]]
    assert (
        next_token._compute_with_byte_limit(
            get_text_and_batch_sizes, None, texts
        ).to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    "seed, unit, logits_per_step",
    list(product([0, 1, 4, 10], [100, 2000], [1, 24, 1 << 17])),
)
def test_text_metrics_match_dense_model_for_any_block_size(
    monkeypatch, seed, unit, logits_per_step
):
    monkeypatch.setattr(next_token, "_LOGITS_PER_STEP", logits_per_step)
    assert_measures_match(random_weights(seed, unit))


@pytest.mark.parametrize("moving", ["a", "b"])
def test_ties_resolve_to_lowest_token_id_regardless_of_seen_weight(moving):
    model = TableModel(
        make_model_arrow_table(
            [
                ("bias", "", "a", 900_000),
                ("bias", "", "b", 900_000),
                ("seen", "z", moving, 1),
            ]
        )
    )
    metrics = model.measure_all([model.encode("a"), model.encode("b")])
    np.testing.assert_allclose(
        metrics, [[1, np.log(2), np.log(2), 1], [1, np.log(2), np.log(2), 0]]
    )
    assert model(["c"], GREEDY, [0]) == ["a" * 16]


def test_supports_seen_weights_for_entire_vocabulary():
    vocab = json.loads(tokenizer_file(MERGES))["model"]["vocab"]
    assert_measures_match(
        [("seen", TOKENS[index % 10], token, index) for token, index in vocab.items()]
    )


def assert_measures_match(weights: list[tuple]) -> None:
    model = TableModel(make_model_arrow_table(weights))
    dense = DenseModel(make_model_tables(weights), "qa")
    sequences = [[*dense.encode(text), 1] for text in TEXTS]
    np.testing.assert_allclose(
        model.measure_all(sequences), dense.measure_all(sequences), 1e-9, 1e-9
    )
    for settings in (
        GREEDY,
        GenerationSettings(temperature=0.7, top_p=0.91, do_sample=True),
    ):
        seeds = list(range(len(sequences)))
        assert model.new_ids(sequences, settings, seeds) == dense.new_ids(
            sequences, settings, seeds
        )


def test_scoring_avoids_full_vocabulary_softmax_per_position():
    model = TableModel(make_model_arrow_table(random_weights(4)))
    bos_id, *token_ids = model.encode("b a c d abc " * 200)
    with patch.object(np, "exp", wraps=np.exp) as exp_spy:
        assert model.measure([bos_id], token_ids)[0] == len(token_ids)
    assert sum(call.args[0].size for call in exp_spy.call_args_list) < 10 * len(
        token_ids
    )


def test_scoring_avoids_exp_per_token_with_seen_weight():
    vocab = json.loads(tokenizer_file(MERGES))["model"]["vocab"]
    model = TableModel(
        make_model_arrow_table(
            [("seen", "a", token, index) for token, index in vocab.items()]
        )
    )
    bos_id, *token_ids = model.encode("b a c d abc " * 200)
    with patch.object(np, "exp", wraps=np.exp) as exp_spy:
        assert model.measure([bos_id], token_ids)[0] == len(token_ids)
    assert sum(call.args[0].size for call in exp_spy.call_args_list) < 10 * len(
        token_ids
    )


@pytest.mark.parametrize("gap", [0, 1, 4000, 70_000, 74_600, 74_601, 2**31, 2**64])
def test_partial_softmax_is_accurate_for_any_logit_gap(gap):
    (stats,) = next_token._softmax_part(np.array([[-float(gap), 0]]), np.array([7, 9]))
    logit = -gap / next_token.WEIGHT_PER_LOGIT
    assert (stats["best"], stats["top"]) == (9 if gap else 7, 0)
    np.testing.assert_allclose(
        [stats["odds"], stats["odds_by_logs"]],
        [1 + np.exp(logit), logit * np.exp(logit)],
        1e-14,
    )


@pytest.mark.parametrize("places_per_step", [1, 5, 1 << 12])
@pytest.mark.parametrize("own", [TEXTS, ["c"], ["c", "c"], ["", " a"], ["", ""]])
@pytest.mark.parametrize("template", ["", "abc d ab abc\n"])
def test_text_metrics_match_dense_model_with_shared_prefix(
    monkeypatch, template, own, places_per_step
):
    monkeypatch.setattr(next_token, "_LOGITS_PER_STEP", 24)
    monkeypatch.setattr(next_token, "_PLACES_PER_STEP", places_per_step)
    weights = random_weights(4)
    model = TableModel(make_model_arrow_table(weights))
    dense = DenseModel(make_model_tables(weights), "qa")
    sequences = [[*dense.encode(template + suffix), 1] for suffix in own]
    np.testing.assert_allclose(
        model.measure_all(sequences), dense.measure_all(sequences), 1e-9, 1e-9
    )


def test_text_metrics_include_null_empty_and_duplicate_texts(spark):
    weights = random_weights(4)
    texts = ["a b d", "a b d", "a b c", None, ""]
    model_table = make_model_arrow_table(weights)
    dense = DenseModel(make_model_tables(weights), "qa")
    texts_df = create_local_df(
        spark, list(enumerate(texts)), "example_id bigint, text string"
    )
    metrics_df = compute_text_metrics(
        texts_df, CallerCheckpoints({"qa": lambda: TableModel(model_table)})
    ).orderBy("example_id")
    expected = dense.measure_all([[*dense.encode(text or ""), 1] for text in texts])
    np.testing.assert_allclose(
        metrics_df.select("n_tokens", "loss", "entropy", "n_right").collect(),
        expected,
        1e-9,
    )


def test_shared_prefix_is_scored_once():
    model = TableModel(make_model_arrow_table(random_weights(4)))
    sequences = [[*model.encode("b a c d abc " * 50 + text), 1] for text in TEXTS]
    with patch.object(
        next_token, "_softmax_part", wraps=next_token._softmax_part
    ) as softmax_spy:
        assert [metrics[0] for metrics in model.measure_all(sequences)] == [
            len(token_ids) - 1 for token_ids in sequences
        ]
    assert sum(len(call.args[0]) for call in softmax_spy.call_args_list) < 2 * len(
        sequences[0]
    )


def test_cumulative_sums_avoid_scanning_one_row_per_position(monkeypatch):
    monkeypatch.setattr(next_token, "_LOGITS_PER_STEP", 100)
    model = TableModel(make_model_arrow_table(random_weights(4)))
    bos_id, *token_ids = model.encode("b a c d abc " * 200)
    with patch.object(
        next_token, "_accumulate", wraps=next_token._accumulate
    ) as accumulate_spy:
        assert model.measure([bos_id], token_ids)[0] == len(token_ids)
    assert (
        sum(len(call.args[0]) for call in accumulate_spy.call_args_list)
        < len(token_ids) / 10
    )


@pytest.mark.parametrize(
    "width, top_p", list(product([1, 4, 512, 3000], [0.01, 0.5, 0.9, 1]))
)
def test_sample_tokens_matches_sampling_from_full_distribution(width, top_p):
    rng = np.random.default_rng(width)
    seeds = np.arange(-150, 150)
    logits = rng.integers(-4, 4, (300, width)) * rng.choice([0, 0.1, 1, 500], (300, 1))
    logits[::3, 1::2] = -np.inf
    for settings in (
        GREEDY,
        GenerationSettings(temperature=0.7, top_p=top_p, do_sample=True),
    ):
        expected = draw(token_probabilities(logits, settings), seeds, 3).tolist()
        assert sample_tokens(logits, settings, seeds, 3).tolist() == expected
        assert [
            sample_tokens(logits[[row]], settings, seeds[[row]], 3)[0]
            for row in range(300)
        ] == expected


@pytest.mark.parametrize("do_sample, widest", [(False, 0), (True, 2)])
def test_sampling_considers_only_top_p_tokens(do_sample, widest):
    model = TableModel(
        make_model_arrow_table([("bias", "", "a", 1000), ("bias", "", "b", 1000)])
    )
    with patch("holdfast.models.decoding.draw", wraps=draw) as draw_spy:
        (text,) = model(["c"], GenerationSettings(top_p=0.9, do_sample=do_sample), [7])
    assert len(text) == 16 and set(text) == ({"a", "b"} if do_sample else {"a"})
    assert (
        max((call.args[0].shape[1] for call in draw_spy.call_args_list), default=0)
        == widest
    )
