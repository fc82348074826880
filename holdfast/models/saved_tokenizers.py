"""Tokenizers loaded from checkpoint folders, of any type that the ``tokenizers`` library supports.

A folder's ``tokenizer.json`` defines normalization, tokenization and the special tokens added around a text. Its
settings files specify the padding token, which defaults to the end-of-text token. All of these may differ between
the runs of one job. The files are read on the executors, and each worker loads a tokenizer once.
"""

import json
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    create_map,
    format_string,
    isnull,
    lit,
    raise_error,
    try_element_at,
    when,
)
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from holdfast.errors import (
    IncompleteFolderError,
    InputError,
    require_columns,
    require_empty,
)
from holdfast.models.by_run import MAX_BROADCAST_BYTES, CheckpointTable
from holdfast.models.vocabularies import Tokenizers
from holdfast.session import create_local_df
from holdfast.sources.byte_ranges import read_ranges
from holdfast.sources.manifest import list_files
from holdfast.sources.storage import Folder, materialize

# The files that a trainer saves with a tokenizer. The first settings file that defines a token takes precedence.
TOKENIZER_FILE = "tokenizer.json"
SETTINGS_FILES = ("tokenizer_config.json", "special_tokens_map.json")

_COLUMNS = ["run", "tokenizer_json", "settings_json"]
_ENCODED_TYPE = pa.struct({"n_tokens": pa.int64(), "input_ids": pa.list_(pa.int64())})
_METADATA_SCHEMA = pa.schema(
    {
        "run": pa.string(),
        "pad_id": pa.int64(),
        "unknown_id": pa.int64(),
        "fault": pa.string(),
    }
)


def read_tokenizer_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each run's folder into a row with its ``run``, ``tokenizer_json`` and ``settings_json`` array.

    Checkpoints in subfolders are ignored. Raises ``IncompleteFolderError`` if a folder has no tokenizer.
    """
    names = [TOKENIZER_FILE, *SETTINGS_FILES]
    folders = {run: Folder(spark, path).uri() for run, path in paths.items()}
    expected_files = [
        (run, name, f"{folder}/{name}")
        for run, folder in folders.items()
        for name in names
    ]
    manifest = list_files(spark, list(folders.values()), r"\.json\z")
    files_df = create_local_df(
        spark, expected_files, "run string, name string, file_path string"
    )
    files_df = materialize(
        files_df.join(manifest.files.distinct(), "file_path", "left")
    )
    missing_df = files_df.where(
        isnull("n_bytes") & (col("name") == TOKENIZER_FILE)
    ).select("file_path")
    require_empty(missing_df, IncompleteFolderError, "checkpoints lack a tokenizer")

    ranges_df = files_df.where("n_bytes IS NOT NULL").selectExpr(
        "*", "0L AS start", "n_bytes AS end"
    )
    texts_df = read_ranges(
        manifest,
        ranges_df,
        "text",
        "string",
        partial(str, encoding="utf-8-sig", errors="replace"),
    )
    tokenizer, *settings = (
        F.max(when(col("name") == name, col("text"))) for name in names
    )
    return materialize(
        texts_df.groupBy("run")
        .agg(tokenizer, array_compact(array(settings)))
        .toDF(*_COLUMNS)
    )


class SavedTokenizers(Tokenizers):
    """Tokenizers built from :func:`read_tokenizer_files`. A corrupt one raises an ``InputError`` naming its run.

    Special-token strings in the input are encoded as plain text unless ``control_strings`` is set, which templates
    containing them require. Null text is treated as empty. A text is encoded in full by one task before truncation.
    """

    def __init__(
        self,
        files: DataFrame,
        control_strings: bool = False,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        files = require_columns(files, _COLUMNS, "tokenizer files").select(_COLUMNS)
        self._facts = files.mapInArrow(
            _inspect_tokenizers,
            "run string, pad_id bigint, unknown_id bigint, fault string",
        ).collect()
        if errors := sorted(
            f"{row.run}: {row.fault}" for row in self._facts if row.fault
        ):
            raise InputError("damaged tokenizers: " + "; ".join(errors))
        self._table = CheckpointTable(
            files,
            partial(_Encoder, control_strings=control_strings),
            max_broadcast_bytes,
        )
        self.runs = self._table.runs

    def encode(self, texts: DataFrame, run: str, max_length: int | None) -> DataFrame:
        """Encode texts, truncating on the right and preserving the surrounding special tokens as far as they fit."""

        def encode_texts(encoder: _Encoder, batch: pa.Array) -> pa.Array:
            encodings = (
                encoder.encode(text.as_py() or "", max_length) for text in batch
            )
            return pa.array(encodings, _ENCODED_TYPE, size=len(batch))

        encoded_df = self._table.apply(
            texts,
            run,
            encode_texts,
            ["text"],
            "n_tokens bigint, input_ids array<bigint>",
        )
        return encoded_df.withColumns(
            {name: col("_result")[name] for name in _ENCODED_TYPE.names}
        ).drop("text", "_result")

    def pad_id(self, run: Column) -> Column:
        error_expr = raise_error(
            format_string(
                "the tokenizer of %s names no padding or end-of-text token", run
            )
        )
        return coalesce(self._fact("pad_id", run), error_expr)

    def unknown_id(self, run: Column) -> Column:
        return self._fact("unknown_id", run)

    def _fact(self, field: str, run: Column) -> Column:
        entries = chain.from_iterable(
            (lit(row.run), lit(row[field]).cast("bigint")) for row in self._facts
        )
        return try_element_at(create_map(*entries).cast("map<string, bigint>"), run)


class _Encoder:
    """One run's tokenizer, loaded within a task, with its saved padding and truncation settings disabled."""

    def __init__(self, checkpoint: pa.Table, control_strings: bool):
        self._tokenizer = Tokenizer.from_str(checkpoint["tokenizer_json"][0].as_py())
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.encode_special_tokens = not control_strings
        # Probe the post-processor with a one-word vocabulary to find the special tokens it prepends and appends.
        probe = Tokenizer(WordLevel({"word": 0}))
        probe.post_processor = self._tokenizer.post_processor
        encoding = probe.encode("word")
        word_idx = encoding.special_tokens_mask.index(0)
        self._before = encoding.ids[:word_idx]
        self._after = encoding.ids[word_idx + 1 :]

    def encode(self, text: str, max_length: int | None) -> tuple[int, list[int]]:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        n_special = len(self._before + self._after)
        max_text_tokens = None if max_length is None else max(max_length - n_special, 0)
        return (
            len(ids) + n_special,
            [*self._before, *ids[:max_text_tokens], *self._after][:max_length],
        )


def _inspect_tokenizers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        # Catch broadly: the tokenizers library has no dedicated exception class for parse errors.
        try:
            metadata = _special_ids(row["tokenizer_json"], row["settings_json"] or [])
        except Exception as error:
            metadata = {"fault": repr(error)}
        yield pa.RecordBatch.from_pylist(
            [{"run": row["run"], **metadata}], _METADATA_SCHEMA
        )


def _special_ids(
    tokenizer_json: str, settings_json: list[str]
) -> dict[str, int | None]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = json.loads(tokenizer_json)["model"]
    configs = [json.loads(text) for text in settings_json]

    def get_token_id(token: str | dict | None) -> int | None:
        content = token["content"] if isinstance(token, dict) else token
        if content and tokenizer.token_to_id(content) is None:
            raise LookupError(f"{content} is not in the vocabulary")
        return tokenizer.token_to_id(content) if content else None

    pad_token = next(
        (
            config[key]
            for key in ("pad_token", "eos_token")
            for config in configs
            if config.get(key)
        ),
        None,
    )
    return {
        "pad_id": get_token_id(pad_token),
        "unknown_id": model.get("unk_id", get_token_id(model.get("unk_token"))),
    }
