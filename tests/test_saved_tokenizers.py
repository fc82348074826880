"""Tests for tokenizers in checkpoint folders. The synthetic folders use public vocabularies; some are corrupt."""

import json
import os
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from holdfast.cli import main
from holdfast.errors import IncompleteFolderError, InputError
from holdfast.models.saved_tokenizers import (
    SETTINGS_FILES,
    TOKENIZER_FILE,
    SavedTokenizers,
    read_tokenizer_files,
)
from holdfast.models.tokenizers import RunTokenizer
from holdfast.operators.tokens import pad_batches, tokenize
from holdfast.session import create_local_df
from holdfast.sources.outputs import Output
from tests.odd_tables import TEXTS
from tests.support import rows, write_files

CONFIG, TOKEN_MAP = SETTINGS_FILES
EOS_TOKEN = "<|endoftext|>"
SAMPLES = [*TEXTS, f"Yes! It's 12.5% {EOS_TOKEN} ÉLAN", "Yes or No " * 3000]
SETTINGS = {
    f"bytes/{CONFIG}": {"pad_token": None, "eos_token": EOS_TOKEN},
    f"words/{CONFIG}": {"eos_token": EOS_TOKEN},
    f"words/{TOKEN_MAP}": {"pad_token": {"content": "!"}},
    f"pieces/{TOKEN_MAP}": {"eos_token": "</s>"},
}
PAD_IDS = {"bytes": 50256, "pieces": 1, "words": 0}


def load_reference_tokenizer(
    run: str, max_length: int | None = None, control_strings: bool = False
) -> Tokenizer:
    if run == "pieces":
        tokenizer = Tokenizer(
            models.Unigram(
                [(piece, -1.0) for piece in ("Yes", "</s>", "No", "<unk>")], unk_id=3
            )
        )
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    else:
        file_name = {"bytes": "byte_bpe_50k.json", "words": "word_bpe_49k.json"}[run]
        tokenizer = Tokenizer.from_file(
            str(Path(os.environ["TOKENIZER_DIR"], file_name))
        )
    if run == "words":
        special_tokens = [("<|startoftext|>", 49406), (EOS_TOKEN, 49407)]
        tokenizer.post_processor = processors.TemplateProcessing(
            f"<|startoftext|> $A {EOS_TOKEN}", special_tokens=special_tokens
        )
    if max_length:
        tokenizer.enable_truncation(max_length)
    tokenizer.encode_special_tokens = not control_strings
    return tokenizer


@pytest.fixture(scope="module")
def paths(tmp_path_factory):
    file_contents = {name: json.dumps(settings) for name, settings in SETTINGS.items()}
    for run in PAD_IDS:
        tokenizer = load_reference_tokenizer(run, max_length=4)
        tokenizer.enable_padding(length=9)
        file_contents |= {
            f"{run}/{TOKENIZER_FILE}": tokenizer.to_str(),
            f"{run}/checkpoint-1/{TOKENIZER_FILE}": "{",
        }
    root = write_files(tmp_path_factory.mktemp("saved models"), file_contents)
    return {run: f"{root}/{run}" for run in PAD_IDS}


@pytest.fixture(scope="module")
def files(spark, paths):
    return read_tokenizer_files(spark, paths)


@pytest.fixture
def texts(spark):
    records = [(run, key, text) for key, text in enumerate(SAMPLES) for run in PAD_IDS]
    return create_local_df(spark, records, "run string, example_id bigint, text string")


@pytest.mark.parametrize(
    "max_length, control_strings, broadcast_bytes",
    [(None, False, 64 << 20), (12, True, 0)],
)
def test_token_ids_match_reference_tokenizer_for_each_run(
    files, texts, max_length, control_strings, broadcast_bytes
):
    expected = []
    for run in PAD_IDS:
        full_tokenizer = load_reference_tokenizer(run, None, control_strings)
        truncating_tokenizer = load_reference_tokenizer(
            run, max_length, control_strings
        )
        for key, text in enumerate(SAMPLES):
            ids = truncating_tokenizer.encode(text or "").ids
            expected.append(
                (run, key, len(full_tokenizer.encode(text or "")), ids, [1] * len(ids))
            )
    tokenizer = RunTokenizer(
        SavedTokenizers(files, control_strings, broadcast_bytes), col("run")
    )
    assert rows(tokenize(texts, tokenizer, max_length)) == expected


def test_padding_uses_run_pad_token_or_falls_back_to_eos(files, texts):
    expected = []
    for run, pad_id in PAD_IDS.items():
        tokenizer = load_reference_tokenizer(run, max_length=16)
        tokenizer.enable_padding(pad_id=pad_id)
        for start in range(0, len(SAMPLES), 4):
            batch = tokenizer.encode_batch(
                [text or "" for text in SAMPLES[start : start + 4]]
            )
            expected += [
                (run, key, start // 4, encoding.ids, encoding.attention_mask)
                for key, encoding in enumerate(batch, start)
            ]
    tokenizer = RunTokenizer(SavedTokenizers(files), col("run"))
    assert (
        rows(pad_batches(texts, tokenizer, ["run"], batch_size=4, max_length=16))
        == expected
    )


def test_tokenizer_without_settings_encodes_but_cannot_pad(files, texts):
    no_settings_df = files.withColumn("settings_json", F.slice("settings_json", 1, 0))
    tokenizer = RunTokenizer(SavedTokenizers(no_settings_df), "words")
    assert rows(
        tokenize(texts, tokenizer, max_length=1).select("input_ids").distinct()
    ) == [([49406],)]
    with pytest.raises(SparkRuntimeException, match="words names no padding"):
        pad_batches(texts, tokenizer, ["run"]).collect()


def test_errors_identify_missing_and_corrupt_tokenizers(spark, tmp_path):
    valid_json = load_reference_tokenizer("pieces").to_str()
    json_by_run = {
        "cut": valid_json[:-9],
        "empty": "",
        "mismatched": valid_json,
        "sound": valid_json,
        "unsettled": valid_json,
    }
    settings = {
        f"mismatched/{CONFIG}": '{"pad_token": "[PAD]"}',
        f"unsettled/{CONFIG}": "{",
        f"none/{CONFIG}": "{}",
    }
    root = write_files(
        tmp_path,
        {f"{run}/{TOKENIZER_FILE}": text for run, text in json_by_run.items()}
        | settings,
    )
    with pytest.raises(IncompleteFolderError, match=f"none/{TOKENIZER_FILE}"):
        read_tokenizer_files(spark, {"none": f"{root}/none"})
    files_df = read_tokenizer_files(
        spark,
        {run: f"{root}/{run}" for run in json_by_run} | {"again": f"{root}/sound"},
    )
    assert rows(files_df.where("run = 'again'")) == [("again", valid_json, [])]
    with pytest.raises(
        InputError,
        match=r"s: cut: .*; empty: .*; mismatched: [^;]*\[PAD\][^;]*; unsettled: ",
    ):
        SavedTokenizers(files_df)


def test_cli_tokenizes_training_folders(spark, paths, tmp_path, output):
    csv_text = "dataset,question,context,final_decision\nqa,Sure!,No,yes\n"
    split_files = {
        f"{folder}/{split}.csv": csv_text
        for folder in ("qa", "stress-x")
        for split in ("train", "val")
    }
    model_args = [
        "--checkpoints",
        f"base={paths['bytes']}",
        f"qa={paths['pieces']}",
        "--parents",
        "qa=base",
        "stress=qa",
    ]
    main(
        [
            "tokenize",
            write_files(tmp_path / "folders", split_files),
            output,
            "qa",
            "stress-x",
            *model_args,
        ],
        spark,
    )
    tokens_df = spark.read.parquet(f"{Output(spark, output).current()}/tokens").where(
        "split = 'train'"
    )
    (_, bpe_ids, n_bpe_unknown), (_, unigram_ids, n_unigram_unknown) = rows(
        tokens_df, "folder", "input_ids", "n_unknown"
    )
    assert (
        "Sure!" in load_reference_tokenizer("bytes").decode(bpe_ids)
        and 0 in bpe_ids
        and n_bpe_unknown == 0
    )
    assert unigram_ids[-1] == 0 and n_unigram_unknown == unigram_ids.count(3) > 0
