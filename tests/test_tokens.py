import random
import time
from collections import defaultdict
from itertools import product
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, expr, get, lit
from tokenizers import Tokenizer

from holdfast.models.checkpoints import LetterCheckpoints
from holdfast.models.subwords import SubwordTokenizer, SubwordTokenizers
from holdfast.models.tokenizers import RunTokenizer
from holdfast.models.vocabularies import (
    BroadcastVocabularies,
    JoinedVocabularies,
    load_vocabularies,
)
from holdfast.operators.generation import generate
from holdfast.operators.tokens import pad_batches, tokenize
from holdfast.plans.corpus import prepare_finetune_inputs, tokenize_datasets
from holdfast.queries import corpus, inputs
from holdfast.session import create_local_df
from holdfast.sources.tables import read_table
from tests.odd_tables import TEXTS, tokenizer_file
from tests.support import rows


@pytest.fixture
def texts(spark):
    return create_local_df(
        spark, list(enumerate(TEXTS * 2)), "example_id bigint, text string"
    )


@pytest.fixture
def both_ways(spark, odd_dir):
    tokens_df = read_table(spark, odd_dir, "model_tokens")
    broadcast = load_vocabularies(tokens_df)
    joined = load_vocabularies(tokens_df, max_broadcast_entries=10)
    assert isinstance(broadcast, BroadcastVocabularies) and isinstance(
        joined, JoinedVocabularies
    )
    return broadcast, joined


@pytest.mark.parametrize("max_length", [3, None])
def test_broadcast_and_joined_vocabularies_match_dict_lookup(
    odd, texts, both_ways, max_length
):
    token_ids = {
        (row["run"], row["token"]): row["token_id"] for row in odd["model_tokens"]
    }
    runs, expected = ["base", "qa", "absent"], []
    for example_id, text in enumerate(TEXTS * 2):
        encoded = [
            token_ids.get((runs[example_id % 3], word), 0)
            for word in (text or "").split()
        ]
        expected.append(
            (
                example_id,
                len(encoded),
                encoded[:max_length],
                [1] * len(encoded[:max_length]),
            )
        )
    run_col = get(lit(runs), expr("int(example_id % 3)"))
    for vocabularies in both_ways:
        assert (
            rows(tokenize(texts, RunTokenizer(vocabularies, run_col), max_length))
            == expected
        )


def test_broadcast_and_joined_vocabularies_generate_same_predictions(
    spark, odd_dir, both_ways
):
    examples_df = read_table(spark, odd_dir, "qa_examples")
    broadcast, joined = (
        rows(generate(examples_df, LetterCheckpoints(vocabularies)))
        for vocabularies in both_ways
    )
    assert broadcast == joined


def load_reference_tokenizers(spark, data_dir):
    json_by_run = dict(read_table(spark, data_dir, "subword_tokenizers").collect())
    return {
        run: Tokenizer.from_str(tokenizer_json)
        for run, tokenizer_json in json_by_run.items()
    }


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_dataset_encoding_matches_parent_run_reference_tokenizer(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    parent_runs = {"qa": "base", "stress": "qa"}
    reference_tokenizers = load_reference_tokenizers(spark, data_dir)
    expected = []
    for dataset, key, split, text in (
        corpus.training_text(spark, data_dir)
        .where("split IN ('train', 'val')")
        .collect()
    ):
        ids = reference_tokenizers[parent_runs[dataset]].encode(text).ids
        expected.append(
            (dataset, key, split, parent_runs[dataset], len(ids), ids, [1] * len(ids))
        )
    assert rows(corpus.tokenize_with_subwords(spark, data_dir)) == sorted(expected)


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.text("ab", min_size=1, max_size=2)] * 2), unique=True),
    st.text("ab", max_size=30),
)
def test_bpe_merges_lowest_rank_pair_first_and_leftmost_on_ties(merges, text):
    merges += [
        pair
        for pair in [("a", "a"), ("a", "b"), ("b", "a"), ("b", "b")]
        if pair not in merges
    ]
    tokenizer = SubwordTokenizer(tokenizer_file(merges))
    tokens = list(text)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        i = min(candidates)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    assert tokenizer.encode(text)[1:] == [tokenizer.ids[token] for token in tokens]


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.text("ab", min_size=1, max_size=2)] * 2)),
    st.text("aabbé😀", max_size=64),
)
def test_short_text_skips_heap_and_matches_heap_merge(merges, text):
    tokenizer = SubwordTokenizer(tokenizer_file([*merges, *product("ab", repeat=2)]))
    with patch("holdfast.models.subwords.heapify") as mock_heapify:
        bos_id, *ids = tokenizer.encode(text)
    assert ids == tokenizer._merge(text) and not mock_heapify.called
    assert tokenizer.encode(None) == tokenizer.encode("") == [bos_id]


def test_encodes_megabyte_without_whitespace_within_time_limit(spark, sample_dir):
    tokenizer_json = dict(
        read_table(spark, sample_dir, "subword_tokenizers").collect()
    )["qa"]
    words = " ".join(
        row.text for row in corpus.training_text(spark, sample_dir).take(200)
    ).split()
    text = "".join(random.Random(1).choices(words, k=250_000))
    start_time = time.process_time()
    ids = SubwordTokenizer(tokenizer_json).encode(text)
    assert time.process_time() - start_time < 20 and len(text) > 1_000_000 > len(ids)
    assert ids == Tokenizer.from_str(tokenizer_json).encode(text).ids


def test_reports_missing_tokenizers_and_selects_tokenizer_per_folder(
    spark, odd_dir, tmp_path
):
    tokenizers = SubwordTokenizers(read_table(spark, odd_dir, "subword_tokenizers"))
    families_df = inputs.read_families(spark, odd_dir)
    schema = "dataset string, example_id bigint, split string, text string"
    texts_df = create_local_df(
        spark,
        [(name, 1, "train", "<|end|>") for name in ("base", "lost", "qa")],
        schema,
    )
    outputs = tokenize_datasets(
        texts_df, families_df, tokenizers, f"{tmp_path}/datasets", max_length=3
    )
    assert rows(outputs["skipped"], "dataset", "status") == [
        ("base", "no_parent"),
        ("lost", "no_tokenizer"),
    ]
    assert rows(outputs["tokens"], "n_tokens", "attention_mask") == [(8, [1, 1, 1])]
    mixed_df = read_table(spark, odd_dir, "mixed_examples")
    tokens_df = prepare_finetune_inputs(
        mixed_df, families_df, tokenizers, f"{tmp_path}/folders", max_length=None
    )["tokens"]
    max_token_ids = dict(
        tokens_df.groupBy("folder").agg(F.max(array_max("input_ids"))).collect()
    )
    assert max_token_ids["qa"] < 263 <= max_token_ids["stress"]


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_subword_tokenizer_round_trips_text_and_pads_batches(
    spark, texts, odd_dir, max_broadcast_bytes
):
    tokenizers_df = read_table(spark, odd_dir, "subword_tokenizers")
    tokenizer = RunTokenizer(
        SubwordTokenizers(tokenizers_df, max_broadcast_bytes), "qa"
    )
    local_tokenizer = SubwordTokenizer(dict(tokenizers_df.collect())["qa"])

    encoded = rows(tokenize(texts, tokenizer, None), "example_id", "input_ids")
    assert [local_tokenizer.decode(ids) for _, ids in encoded] == [
        text or "" for text in TEXTS * 2
    ]
    for key, batch_no, ids, mask in rows(
        pad_batches(texts, tokenizer, by=[], batch_size=4, max_length=6)
    ):
        unpadded_ids = encoded[key][1][:6]
        padded_length = max(len(seq[:6]) for _, seq in encoded[4 * batch_no :][:4])
        assert ids == unpadded_ids + [tokenizer.pad_id] * (
            padded_length - len(unpadded_ids)
        )
        assert mask == [1] * len(unpadded_ids) + [0] * (
            padded_length - len(unpadded_ids)
        )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_length_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lengths_by_split = defaultdict(list)
    for row in corpus.training_text(spark, data_dir).collect():
        lengths_by_split[row.dataset, row.split].append(len(row.text.split()))
    quantiles = rows(corpus.approx_token_length_quantiles(spark, data_dir))
    assert len(quantiles) == 4 * len(lengths_by_split)
    for dataset, split, pct, n_texts, n_tokens in quantiles:
        lengths = lengths_by_split[dataset, split]
        assert n_texts == len(lengths) and n_tokens in lengths
        assert sum(n <= n_tokens for n in lengths) >= (pct - 0.5) / 100 * n_texts - 1
        assert sum(n < n_tokens for n in lengths) <= (pct + 0.5) / 100 * n_texts + 1
