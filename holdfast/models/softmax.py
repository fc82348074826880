"""A softmax classifier from prompts to option letters that can warm-start from saved weights.

Spark ML's linear classifiers always start from zero, so they cannot be used to measure forgetting. This one uses
synchronous gradient descent: at each step the gradients are aggregated on the executors, for any number of
models at once. The sums use fixed-point arithmetic, so the weights are fully independent of the partitioning.
Word features are hashed and shared between tasks, so the weights take 3 MB regardless of corpus size; only the
intercept is task-specific.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from holdfast.functions.words import hashed_words, counts_to_offsets
from holdfast.models.baselines import class_index
from holdfast.models.schedule import Convergence, mini_batch
from holdfast.sources.storage import scratch_path, scratch_scope, write_table
from holdfast.tasks import Task

LETTERS = ("A", "B", "C")
N_FEATURES = 1 << 18
MAX_TASKS = 16

# Added, per example, to the curvature that a word's gradient is divided by, to keep updates to rare words small.
_DAMPING = 0.0025
_FIXED_POINT = 1 << 20
_SUM_COLUMNS = [*LETTERS, "presence", "curvature"]
# Sentinel task and batch number for validation rows, which are only used to compute the loss.
_VALIDATION = -1


def encode_examples(examples: DataFrame, task: Task, task_no: int) -> DataFrame:
    """Encode each example as ``features`` (hashed prompt words) and ``target`` (the letter index, if any)."""
    columns = {
        "features": hashed_words(task.prompt(), N_FEATURES),
        "target": class_index(task, task.target()),
    }
    encoded = examples.withColumns({"task_no": lit(task_no), **columns})
    return encoded.select("task_no", "example_id", "split", *columns)


def init_weights() -> np.ndarray:
    """Return a zero weight matrix with one row per hashed word, followed by one row per task intercept."""
    return np.zeros((N_FEATURES + MAX_TASKS, len(LETTERS)), np.float32)


class TrainingState:
    """Training state of one model.

    ``log`` records ``(step, epoch, loss, eval_loss)`` for the initial weights and for each accepted epoch.
    """

    def __init__(self, weights: np.ndarray, percent: float, settings: Convergence):
        self.weights = weights
        self.percent = percent
        self.log = []
        self.finished = False
        self._rate = settings.learning_rate
        self._tolerance = settings.tolerance
        self._lowest = inf
        self._best = None
        self._n_steps = 0
        self._totals = np.zeros(2)

    def start_epoch(self, sums: pa.Table) -> None:
        """Evaluate the previous epoch on the losses in ``sums`` and, unless converged, take the next step.

        If the loss did not improve, roll back to the best weights and halve the learning rate.
        """
        is_validation = pc.field("task_no") == _VALIDATION
        eval_loss = _mean(*_row_count_and_loss(sums.filter(is_validation)))
        sums = sums.filter(~is_validation)
        loss = (
            (_mean(*_row_count_and_loss(sums)) or 0) if eval_loss is None else eval_loss
        )
        self.finished = abs(loss - self._lowest) < self._tolerance
        if loss < self._lowest:
            self.log.append(
                (self._n_steps, float(len(self.log)), _mean(*self._totals), eval_loss)
            )
            self._lowest, self._best = loss, (self.weights, self._n_steps, sums)
        else:
            self._rate /= 2
        (self.weights, self._n_steps, sums), self._totals = self._best, np.zeros(2)
        if not self.finished:
            self.step(sums)

    def step(self, sums: pa.Table) -> None:
        self.weights, self._n_steps = (
            _update_weights(self.weights, sums, self._rate),
            self._n_steps + 1,
        )
        self._totals += _row_count_and_loss(sums)


def train(
    examples: DataFrame,
    validation: DataFrame,
    initial_weights: np.ndarray,
    settings: Convergence = Convergence(),
    percents: Sequence[float] = (0,),
) -> list[TrainingState]:
    """Train one model per percent from ``initial_weights``, on labelled examples with ``min_percent <= percent``.

    Each model stops on its own ``validation`` loss, and batches are sized by the rows common to all models, so the
    models are independent of each other. The rows are written once, partitioned by batch, and never shuffled.
    """
    spark = examples.sparkSession
    columns = ["features", "target", "task_no", "min_percent", "batch"]
    n_batches = (
        ceil(
            examples.where("target IS NOT NULL AND min_percent = 0").count()
            / settings.batch_size
        )
        or 1
    )
    batched = examples.withColumn(
        "batch",
        mini_batch(settings.seed, n_batches, "task_no", "example_id").cast("string"),
    )
    held_out = validation.withColumns(
        {"min_percent": lit(0), "batch": lit(str(_VALIDATION))}
    )
    states = [TrainingState(initial_weights, percent, settings) for percent in percents]
    with scratch_scope(spark):
        labelled = (
            batched.select(columns)
            .union(held_out.select(columns))
            .where("target IS NOT NULL")
        )
        stored, batch = (
            write_table(labelled, scratch_path(spark, "batches"), "batch"),
            0,
        )
        while active := [state for state in states if not state.finished]:
            batch_rows = stored.where(
                col("batch").isin(str(batch), str(batch or _VALIDATION))
            )
            sums = _sum_gradients(
                batch_rows,
                [state.weights for state in active],
                [state.percent for state in active],
            )
            for model_no, state in enumerate(active):
                (state.step if batch else state.start_epoch)(
                    sums.filter(pc.field("model_no") == model_no)
                )
            batch = (batch + 1) % n_batches
    return states


def with_probabilities(examples: DataFrame, models: Sequence[np.ndarray]) -> DataFrame:
    """Return one row per example and ``model_no``, with the letter ``probabilities`` and their argmax as ``choice``."""
    models_bc = examples.sparkSession.sparkContext.broadcast(list(models))

    @arrow_udf("array<double>")
    def apply_models(features: pa.Array, tasks: pa.Array) -> pa.Array:
        scores = np.hstack(
            [_probabilities(weights, features, tasks) for weights in models_bc.value]
        )
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), scores.shape[1]).cast(
            pa.list_(pa.float64())
        )

    cols = [name for name in examples.columns if name != "features"]
    return (
        examples.select(*cols, apply_models("features", "task_no").alias("scores"))
        .selectExpr("*", f"explode(sequence(0, {len(models) - 1})) AS model_no")
        .selectExpr(
            *cols,
            "model_no",
            f"slice(scores, model_no * {len(LETTERS)} + 1, {len(LETTERS)}) AS probabilities",
        )
        .selectExpr(
            "*",
            "int(array_position(probabilities, array_max(probabilities))) - 1 AS choice",
        )
    )


def save_weights(spark: SparkSession, weights: np.ndarray, path: str) -> None:
    (nonzero_rows,) = weights.any(1).nonzero()
    spark.createDataFrame(_to_table(nonzero_rows, weights[nonzero_rows])).coalesce(
        1
    ).write.parquet(path)


def load_weights(spark: SparkSession, path: str) -> np.ndarray:
    features, values = _from_table(
        spark.read.schema(_table_schema()).parquet(path).toArrow()
    )
    weights = init_weights()
    weights[features] = values
    return weights


def _sum_gradients(
    batch: DataFrame, models: Sequence[np.ndarray], percents: Sequence[float]
) -> pa.Table:
    """Aggregate :data:`_SUM_COLUMNS` by model, task and feature. Intercept rows store the loss in ``curvature``."""
    models_bc = batch.sparkSession.sparkContext.broadcast(list(models))
    keys = ["model_no", "task_no", "feature"]

    def compute_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            groups = product(
                rows["task_no"].unique().to_pylist(),
                rows["held_out"].unique().to_pylist(),
            )
            for (task_no, held_out), (model_no, percent) in product(
                groups, enumerate(percents)
            ):
                in_group = np.equal(rows["task_no"], task_no) & np.equal(
                    rows["held_out"], held_out
                )
                if len(
                    model_rows := rows.filter(
                        in_group & np.less_equal(rows["min_percent"], percent)
                    )
                ):
                    features, sums = _partial_sums(
                        model_rows, models_bc.value[model_no], task_no
                    )
                    key_cols = [
                        np.full(len(features), key)
                        for key in (model_no, _VALIDATION if held_out else task_no)
                    ]
                    yield pa.record_batch(
                        [*key_cols, features, *sums], [*keys, *_SUM_COLUMNS]
                    )[-1 if held_out else 0 :]

    schema = ", ".join(f"{name} bigint" for name in [*keys, *_SUM_COLUMNS])
    partial = batch.selectExpr(
        "* EXCEPT (batch)", f"batch = '{_VALIDATION}' AS held_out"
    ).mapInArrow(compute_gradients, schema)
    totals = (
        partial.groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
        .toArrow()
    )
    models_bc.destroy()
    return totals.sort_by([(key, "ascending") for key in keys])


def _partial_sums(
    rows: pa.RecordBatch, weights: np.ndarray, task_no: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    words = rows["features"].flatten().dictionary_encode()
    sizes = rows["features"].value_lengths().to_numpy()
    errors = _probabilities(weights, rows["features"], rows["task_no"])
    target_idx = (np.arange(len(rows)), rows["target"])
    losses = -np.log(errors[target_idx] + np.finfo(float).tiny)
    presence = 1 / np.sqrt(sizes)
    errors[target_idx] -= 1
    word_terms = np.rint(
        np.vstack([errors.T, np.ones(len(rows)), presence]) * presence * _FIXED_POINT
    )
    intercept_sums = np.rint(
        np.vstack([errors.T, np.ones(len(rows)), losses]) * _FIXED_POINT
    ).sum(axis=1)
    indices = words.indices.to_numpy().astype(np.intp)
    sums = [
        np.append(np.bincount(indices, np.repeat(terms, sizes)), total)
        for terms, total in zip(word_terms, intercept_sums)
    ]
    return np.append(words.dictionary, N_FEATURES + task_no), [
        column.astype(np.int64) for column in sums
    ]


def _row_count_and_loss(sums: pa.Table) -> np.ndarray:
    intercepts = sums.filter(pc.field("feature") >= N_FEATURES)
    return (
        np.array(
            [intercepts[name].to_numpy().sum() for name in ("presence", "curvature")]
        )
        / _FIXED_POINT
    )


def _mean(n_rows: float, total: float) -> float | None:
    return float(total / n_rows) if n_rows else None


def _update_weights(
    weights: np.ndarray, sums: pa.Table, learning_rate: float
) -> np.ndarray:
    """Return the weights after one gradient descent step.

    Words common to most prompts of a task would all be updated in the same direction and overshoot. To avoid
    this, word features are mean-centred per task, and the task's intercept absorbs the offset.
    """
    *gradient, presence, curvature = (
        sums[name].to_numpy() / _FIXED_POINT for name in _SUM_COLUMNS
    )
    gradient = np.column_stack(gradient)
    features = sums["feature"].to_numpy()
    tasks = sums["task_no"].to_numpy()
    is_word = features < N_FEATURES
    intercept_row_by_task = np.zeros(MAX_TASKS, int)
    intercept_row_by_task[tasks[~is_word]] = np.flatnonzero(~is_word)
    n_rows = presence[~is_word].sum()
    words = features[is_word]
    intercept_rows = intercept_row_by_task[tasks[is_word]]
    means = (presence[is_word] / presence[intercept_rows])[:, None]

    delta = np.zeros(weights.shape)
    scale = np.bincount(words, curvature[is_word])[words] + _DAMPING * n_rows
    np.subtract.at(
        delta,
        words,
        (gradient[is_word] - means * gradient[intercept_rows]) / scale[:, None],
    )
    np.subtract.at(delta, features[intercept_rows], means * delta[words])
    delta[features[~is_word]] -= gradient[~is_word] / presence[~is_word, None]
    return (weights + learning_rate * delta).astype(np.float32)


def _probabilities(
    weights: np.ndarray, features: pa.Array, tasks: pa.Array
) -> np.ndarray:
    sizes = features.value_lengths().to_numpy()
    sums = np.add.reduceat(
        weights.take(features.flatten().to_numpy(), 0),
        counts_to_offsets(sizes)[:-1],
        dtype=float,
    )
    logits = sums / np.sqrt(sizes)[:, None] + weights[N_FEATURES + tasks.to_numpy()]
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    return exp_logits / exp_logits.sum(1, keepdims=True)


def _table_schema() -> str:
    return "feature bigint, " + ", ".join(f"{letter} double" for letter in LETTERS)


def _to_table(features: np.ndarray, values: np.ndarray) -> pa.Table:
    return pa.table(
        [features.astype(np.int64), *values.astype(float).T], ["feature", *LETTERS]
    )


def _from_table(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["feature"].to_numpy(), np.column_stack(
        [table[letter].to_numpy() for letter in LETTERS]
    )
