"""Checkpoints for :mod:`holdfast.operators.generation`."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, arrow_udf, col, concat, expr, lit

from holdfast.models.by_run import WorkerCache
from holdfast.models.decoding import draw, token_probabilities
from holdfast.models.versions import folder_versions
from holdfast.models.vocabularies import WEIGHT_COLUMNS, Vocabularies
from holdfast.operators.generation import (
    GenerationSettings,
    resolve_checkpoint_versions,
)
from holdfast.session import parallelism
from holdfast.sources.storage import Folder

Model = Callable[[list[str], GenerationSettings, list[int]], Sequence[str | None]]
"""A callable that maps prompts, settings and per-prompt random seeds to continuations (null on failure)."""


class CallerCheckpoints:
    """Checkpoints for arbitrary Python models, defined by one loader per run that returns a :data:`Model`.

    A loader runs on the executors, once per Python worker that receives prompts, and supplies both the model and
    its tokenizer. An evaluation or refresh reuses results only for runs with an entry in ``versions``, such as a
    training id, since there is no other way to tell that a loader still returns the same weights.
    """

    runs_per_pass = 1

    def __init__(
        self,
        loaders: Mapping[str, Callable[[], Model]],
        batch_size: int = 32,
        calls_per_commit: int = 100_000,
        versions: Mapping[str, str] | None = None,
    ):
        self.runs = list(loaders)
        self.versions = dict(versions or {})
        self.calls_per_commit = calls_per_commit
        self._loaders = dict(loaders)
        self._batch_size = batch_size
        self._cache: WorkerCache | None = None

    def continue_prompts(
        self, requests: DataFrame, runs: Sequence[str], settings: GenerationSettings
    ) -> DataFrame:
        return continued(self.apply_models, requests, runs, settings)

    def apply_models(
        self,
        requests: DataFrame,
        runs: Sequence[str],
        compute: Callable[..., pa.Array],
        inputs: Sequence[Column | str],
        kind: str,
    ) -> DataFrame:
        cache = self._cache = self._cache or WorkerCache(requests.sparkSession, 1)
        compute, n_partitions = with_batching(compute, self._batch_size), parallelism(
            requests.sparkSession
        )
        versions = resolve_checkpoint_versions(self)

        def apply_model(run: str) -> DataFrame:
            cache_key = (run, versions[run])
            loader = self._loaders[run]

            @arrow_udf(kind)
            def call_model(
                batches: Iterator[tuple[pa.Array, ...]],
            ) -> Iterator[pa.Array]:
                for _, *columns in batches:
                    yield compute(cache.get(cache_key, loader), *columns)

            run_df = (
                requests.where(array_contains("runs", run))
                .drop("runs")
                .withColumn("run", lit(run))
            )
            # Always repartition: a model call costs far more than shuffling its prompt.
            repartitioned_df = run_df.repartitionByRange(n_partitions, "example_id")
            # Mark the UDF nondeterministic, or the optimizer may evaluate it more than once.
            return repartitioned_df.withColumn(
                "_result", call_model.asNondeterministic()("run", *inputs)
            )

        empty_df = (
            requests.limit(0)
            .drop("runs")
            .selectExpr("*", "'' AS run", f"CAST(NULL AS {kind}) AS _result")
        )
        return reduce(DataFrame.union, map(apply_model, runs), empty_df)


def checkpoints_from_paths(
    spark: SparkSession,
    paths: Mapping[str, str],
    load: Callable[[str], Model],
    **options: int,
) -> CallerCheckpoints:
    """Create checkpoints that call ``load`` on each run's path. Existing files and folders are versioned by content."""
    existing_paths = {
        run: path for run, path in paths.items() if Folder(spark, path).exists()
    }
    loaders = {run: partial(load, path) for run, path in paths.items()}
    return CallerCheckpoints(
        loaders, versions=folder_versions(spark, existing_paths), **options
    )


class LetterCheckpoints:
    """Linear surrogates for language models that answer with a multiple-choice letter.

    A letter's score is the sum of its weights over the prompt's tokens.
    """

    # A letter's logit is its score divided by this.
    SCORE_PER_LOGIT = 100
    runs_per_pass = 64

    def __init__(self, vocabularies: Vocabularies, calls_per_commit: int = 5_000_000):
        self.runs = vocabularies.runs
        self.versions = vocabularies.versions
        self.calls_per_commit = calls_per_commit
        self._vocabularies = vocabularies

    def continue_prompts(
        self, requests: DataFrame, runs: Sequence[str], settings: GenerationSettings
    ) -> DataFrame:
        choices_df = self.choose_letters(requests, settings)
        return choices_df.withColumn(
            "continuation", concat(lit(" "), "_choice.letter")
        ).drop("_choice")

    def choose_letters(
        self, requests: DataFrame, settings: GenerationSettings, name: str = "_choice"
    ) -> DataFrame:
        """Return one row per request and run, with a struct of its ``letter`` and, if sampling, ``probabilities``."""
        scored_df = self._vocabularies.weigh(requests)
        if not settings.do_sample:
            letter_expr = f"substr('{ascii_uppercase}', int(array_position(sums, array_max(sums))), 1)"
            return scored_df.withColumn(
                name, expr(f"struct({letter_expr} AS letter)")
            ).drop("sums")
        n_letters = len(WEIGHT_COLUMNS)
        score_per_logit = self.SCORE_PER_LOGIT

        @arrow_udf("letter string, probabilities array<double>")
        def sample_letter(sums: pa.Array, seeds: pa.Array) -> pa.Array:
            logits = sums.flatten().to_numpy().reshape(-1, n_letters) / score_per_logit
            probabilities = token_probabilities(logits, settings)
            letters = pa.array(list(ascii_uppercase)).take(
                draw(probabilities, seeds.to_numpy())
            )
            rows = pa.FixedSizeListArray.from_arrays(
                probabilities.ravel(), n_letters
            ).cast(pa.list_(pa.float64()))
            return pa.StructArray.from_arrays(
                [letters, rows], ["letter", "probabilities"]
            )

        return scored_df.withColumn(
            name, sample_letter("sums", settings.row_seed())
        ).drop("sums")


def continued(
    apply_models: Callable[..., DataFrame],
    requests: DataFrame,
    runs: Sequence[str],
    settings: GenerationSettings,
) -> DataFrame:
    """Implement ``continue_prompts`` using ``apply_models``. Each model must be a :data:`Model`."""

    def generate(model: Model, prompts: pa.Array, seeds: pa.Array) -> pa.Array:
        return pa.array(
            model(prompts.to_pylist(), settings, seeds.to_pylist()), pa.string()
        )

    generated_df = apply_models(
        requests, runs, generate, ["prompt", settings.row_seed()], "string"
    )
    return generated_df.withColumn("continuation", col("_result")).drop("_result")


def with_batching(
    compute: Callable[..., pa.Array], batch_size: int
) -> Callable[..., pa.Array]:
    """Wrap ``compute(model, *columns)`` so that it receives at most ``batch_size`` rows per call."""

    def compute_in_batches(model: Model, *columns: pa.Array) -> pa.Array:
        offsets = range(0, len(columns[0]), batch_size)
        return pa.concat_arrays(
            [
                compute(model, *[column[i : i + batch_size] for column in columns])
                for i in offsets
            ]
        )

    return compute_in_batches
