"""Text metrics, label prediction and decoding for checkpoints that expose next-token scores."""

from collections.abc import Callable, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from holdfast.models.decoding import NextTokenModel
from holdfast.operators.generation import CheckpointSet, GenerationSettings

_DECODED_TYPE = pa.list_(
    pa.struct({"ids": pa.list_(pa.int64()), "continuation": pa.string()})
)


class LanguageModels(CheckpointSet, Protocol):
    """Checkpoints whose models implement :class:`~holdfast.models.decoding.NextTokenModel`."""

    def apply_models(
        self,
        requests: DataFrame,
        runs: Sequence[str],
        batch_fn: Callable[..., pa.Array],
        inputs: Sequence[Column | str],
        return_type: str,
    ) -> DataFrame:
        """Return one row per request and run, replacing the ``runs`` array with ``run`` and ``_result``.

        ``_result`` has type ``return_type`` and comes from calling ``batch_fn(model, *inputs)`` on small batches.
        """


def compute_text_metrics(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """Compute ``n_tokens`` and the summed ``loss``, ``entropy`` and ``n_right`` per run and ``text``.

    An end-of-text token is appended, and every token but the first is predicted.
    Each text has an ``example_id``. Null text is treated as empty.
    """

    def score_batch(model: NextTokenModel, batch: pa.Array) -> pa.Array:
        encoded = [
            [*model.encode(text or ""), model.end_of_text_id]
            for text in batch.to_pylist()
        ]
        return pa.array(model.measure_all(encoded), pa.list_(pa.float64()))

    metrics = _apply_all_models(texts, models, score_batch, ["text"], "array<double>")
    names = enumerate(["n_tokens", "loss", "entropy", "n_right"])
    return metrics.withColumns(
        {name: col("_result")[index] for index, name in names}
    ).drop("text", "_result")


def predict_labels(prompts: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict an ``answer`` per run and ``prompt`` by choosing the most likely of its ``labels``.

    Each label is scored as a continuation after a space. Ties go to the first label.
    """

    def predict_batch(
        model: NextTokenModel, texts: pa.Array, candidates: pa.Array
    ) -> pa.Array:
        labels = candidates.to_pylist()
        scored = zip(labels, model.label_losses(texts.to_pylist(), labels))
        return pa.array(
            [row_labels[losses.index(min(losses))] for row_labels, losses in scored],
            pa.string(),
        )

    predictions = _apply_all_models(
        prompts, models, predict_batch, ["prompt", "labels"], "string"
    )
    return predictions.withColumnRenamed("_result", "answer")


def decode_prompts(
    prompts: DataFrame, models: LanguageModels, configs: Sequence[GenerationSettings]
) -> DataFrame:
    """Add ``_decoded`` per run and ``prompt``: the new token ``ids`` and ``continuation`` for each of ``configs``."""

    def decode_batch(
        model: NextTokenModel, texts: pa.Array, *seeds: pa.Array
    ) -> pa.Array:
        encoded = [model.encode(text) for text in texts.to_pylist()]
        new_ids = [
            model.new_ids(encoded, config, row_seeds.to_pylist())
            for config, row_seeds in zip(configs, seeds)
        ]
        return pa.array(
            [[(ids, model.decode(ids)) for ids in row] for row in zip(*new_ids)],
            _DECODED_TYPE,
        )

    inputs = ["prompt", *[config.row_seed() for config in configs]]
    decoded = _apply_all_models(
        prompts,
        models,
        decode_batch,
        inputs,
        "array<struct<ids array<bigint>, continuation string>>",
    )
    return decoded.withColumnRenamed("_result", "_decoded")


def _apply_all_models(
    df: DataFrame,
    models: LanguageModels,
    batch_fn: Callable[..., pa.Array],
    inputs: Sequence[Column | str],
    return_type: str,
) -> DataFrame:
    requests = df.withColumn("runs", lit(list(models.runs)).cast("array<string>"))
    return models.apply_models(requests, models.runs, batch_fn, inputs, return_type)
