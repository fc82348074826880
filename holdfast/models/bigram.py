"""A small bigram language model that trains on the cluster.

The base model predicts each token from its unigram frequency, its ``prior``. Fine-tuning learns a
non-negative ``boost`` per bigram, and the probability of a token is then
proportional to ``prior * exp(boost)``. A checkpoint is a ``(run, previous, token_id, boost)`` table.

The loss depends on a mini-batch only through its bigram counts, and decomposes into one independent
term per previous token. Spark therefore counts the bigrams, and gradient descent runs in parallel over
shards keyed by previous token, whose size is bounded by the vocabulary rather than the corpus.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, lit, try_divide

from holdfast.models.schedule import Schedule
from holdfast.models.vocabularies import END_OF_TEXT_ID, UNKNOWN_ID
from holdfast.operators.mixing import union_by_name
from holdfast.sources.storage import materialize
from holdfast.sources.tables import SCHEMAS

TUNING_SCHEDULE = Schedule(epochs=3, learning_rate=3.0)

# Added to a previous token's count when averaging its gradient, so rare contexts get small updates.
DAMPING = 20
_COUNTS_PER_SHARD = 1_000_000
_TOTALS = ("n_tokens", "loss", "entropy", "n_right", "squared_gradient")
_SHARD_SCHEMA = (
    "run string, previous bigint, token_id bigint, boost double, step int, part int, "
    + ", ".join(f"{name} double" for name in _TOTALS)
)


def count_bigrams(encoded: DataFrame) -> DataFrame:
    """Count the bigrams in ``input_ids`` per run and part, returning ``(run, part, previous, token_id, n)``.

    ``part`` identifies a mini-batch, or a held-out set if negative. Every text is wrapped in end-of-text tokens.
    """
    end_token = f"array({END_OF_TEXT_ID}L)"
    bigrams = f"inline(arrays_zip(concat({end_token}, input_ids), concat(input_ids, {end_token}))) AS (previous, token_id)"
    group_keys = ["run", "part", "previous", "token_id"]
    return (
        encoded.selectExpr("run", "part", bigrams)
        .groupBy(group_keys)
        .agg(count("*").alias("n"))
    )


def build_base_model(vocabulary: DataFrame, counts: DataFrame) -> DataFrame:
    """Return ``(token, token_id, prior)``, where ``prior`` is the token's smoothed frequency in the training parts."""
    special_tokens = vocabulary.sparkSession.range(1).selectExpr(
        "string(NULL) AS token",
        f"explode(array({UNKNOWN_ID}L, {END_OF_TEXT_ID}L)) AS token_id",
    )
    train_counts = (
        counts.where("part >= 0").groupBy("token_id").agg(F.sum("n").alias("n"))
    )
    tokens = (
        vocabulary.select("token", "token_id")
        .union(special_tokens)
        .join(train_counts, "token_id", "left")
    )
    smoothed = tokens.selectExpr("token", "token_id", "coalesce(n, 0) + 1 AS n")
    return smoothed.select(
        "token",
        "token_id",
        try_divide("n", smoothed.agg(F.sum("n")).scalar()).alias("prior"),
    )


@dataclass(frozen=True)
class _Prior:
    """Summary statistics of the prior, which let a shard account for tokens it has no bigram for."""

    entropy: float
    likeliest_id: int
    likeliest: float


class Tuner:
    """Fine-tunes checkpoints that share a base model."""

    def __init__(
        self, untuned: DataFrame, n_counts: int, schedule: Schedule = TUNING_SCHEDULE
    ):
        self._untuned, self._schedule = untuned, schedule
        summary_exprs = [
            "-sum(prior * ln(prior))",
            "min_by(token_id, struct(-prior, token_id))",
            "max(prior)",
        ]
        self._prior = _Prior(*untuned.selectExpr(*summary_exprs).first())
        self._shards = max(
            untuned.sparkSession.sparkContext.defaultParallelism,
            ceil(n_counts / _COUNTS_PER_SHARD),
        )

    def tune(
        self, counts: DataFrame, initial_checkpoint: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Train each run in ``counts`` from its boosts in ``initial_checkpoint``. Return the checkpoint and step metrics.

        Each metrics row has the mean ``loss``, ``entropy`` and ``mean_token_accuracy`` over the
        ``n_tokens`` of one part: a mini-batch just before its update, or a held-out set at step
        0 and after each epoch.
        """
        bigrams = counts.selectExpr("*", "0D AS boost")
        if initial_checkpoint is not None:
            bigrams = bigrams.unionByName(
                initial_checkpoint.selectExpr("*", "0 AS part", "0L AS n")
            )
        prior, schedule = self._prior, self._schedule

        def train_shard(shard: pd.DataFrame) -> pd.DataFrame:
            return (
                _Shard(shard, prior).descend(schedule).assign(run=shard["run"].iat[0])
            )

        bigrams = bigrams.join(self._untuned.drop("token"), "token_id")
        sharded = bigrams.selectExpr(
            "*", f"pmod(xxhash64(previous), {self._shards}) AS shard"
        )
        results = materialize(
            sharded.groupBy("run", "shard").applyInPandas(train_shard, _SHARD_SCHEMA)
        )
        totals = results.where("n_tokens > 0")
        step_metrics = totals.groupBy("run", "step", "part").agg(
            F.sum("n_tokens").alias("n_tokens"),
            expr("sum(loss) / sum(n_tokens) AS loss"),
            expr("sum(entropy) / sum(n_tokens) AS entropy"),
            expr("sum(n_right) / sum(n_tokens) AS mean_token_accuracy"),
            expr("sqrt(sum(squared_gradient)) / sum(n_tokens) AS grad_norm"),
        )
        return (
            results.where("boost > 0").select("run", "previous", "token_id", "boost"),
            step_metrics,
        )

    def trainer_log(self, step_metrics: DataFrame, validation_part: int) -> DataFrame:
        """Convert step metrics to the trainer log schema used by :mod:`holdfast.operators.logs`."""
        metric_cols = ["loss", "entropy", "mean_token_accuracy"]
        learning_rates = lit([0.0, *self._schedule.rates()])
        progress_cols = [
            "run",
            "bigint(step) AS step",
            f"step / {self._schedule.steps_per_epoch} AS epoch",
        ]
        train_log = (
            step_metrics.where("part >= 0")
            .withColumn("learning_rate", get(learning_rates, "step"))
            .selectExpr(
                "2L * step AS log_id",
                *progress_cols,
                *metric_cols,
                "grad_norm",
                "learning_rate",
                "sum(n_tokens) OVER (PARTITION BY run ORDER BY step) AS num_tokens",
            )
        )
        eval_log = step_metrics.where(f"part = {validation_part}").selectExpr(
            "2L * step + 1 AS log_id",
            *progress_cols,
            *[f"{metric} AS eval_{metric}" for metric in metric_cols],
        )
        empty_log = step_metrics.sparkSession.read.schema(
            SCHEMAS["trainer_logs"]
        ).parquet()
        return union_by_name([empty_log, train_log, eval_log])


class _Shard:
    """One run's boosts for a subset of previous tokens, stored in arrays with one entry per bigram."""

    def __init__(self, bigrams: pd.DataFrame, prior_stats: _Prior):
        grouped = bigrams.groupby(["previous", "token_id"])
        self._pairs = grouped[["prior", "boost"]].max().reset_index()
        self._token_id, self._prior, self._boost = (
            self._pairs[c].to_numpy() for c in ("token_id", "prior", "boost")
        )
        _, self._starts, self._context = np.unique(
            self._pairs["previous"], return_index=True, return_inverse=True
        )
        self._pair_no = grouped.ngroup().to_numpy()
        self._part = bigrams["part"].to_numpy()
        self._n = bigrams["n"].to_numpy()
        self._others = prior_stats

    def descend(self, schedule: Schedule) -> pd.DataFrame:
        """Run projected gradient descent. Return the final boosts, followed by the metric totals for each step."""
        held_out_parts = np.unique(self._part[self._part < 0])
        totals = [(0, part, *self._measure(part)[0]) for part in held_out_parts]
        for step, learning_rate in enumerate(schedule.rates(), 1):
            part = (step - 1) % schedule.steps_per_epoch
            batch_totals, gradient = self._measure(part)
            totals.append((step, part, *batch_totals))
            self._boost = np.maximum(self._boost - learning_rate * gradient, 0)
            if step % schedule.steps_per_epoch == 0:
                totals += [
                    (step, part, *self._measure(part)[0]) for part in held_out_parts
                ]
        boosts = (
            self._pairs[["previous", "token_id"]]
            .astype("Int64")
            .assign(boost=self._boost)
        )
        step_totals = pd.DataFrame(totals, columns=["step", "part", *_TOTALS]).astype(
            {"step": "Int32", "part": "Int32"}
        )
        return pd.concat([boosts[self._boost > 0], step_totals])

    def _measure(self, part: int) -> tuple[list[float], np.ndarray]:
        """Compute the :data:`_TOTALS` for a part, and the gradient averaged per previous token."""
        counts = np.bincount(self._pair_no, self._n * (self._part == part))
        weight = self._prior * np.exp(self._boost)
        log_weight = np.log(weight)
        # The priors sum to 1, so the remaining probability mass accounts for tokens with no bigram here.
        normalizer = 1 + self._by_context(weight - self._prior)
        weighted_log_sum = (
            self._by_context(weight * log_weight - self._prior * np.log(self._prior))
            - self._others.entropy
        )
        loss = np.log(normalizer) - log_weight
        entropy = np.log(normalizer) - weighted_log_sum / normalizer
        context_counts = self._by_context(counts)
        gradient = context_counts * weight / normalizer - counts
        totals = [
            counts,
            counts * loss,
            counts * entropy,
            counts * self._is_likeliest(weight),
            gradient**2,
        ]
        return [values.sum() for values in totals], gradient / (
            context_counts + DAMPING
        )

    def _is_likeliest(self, weight: np.ndarray) -> np.ndarray:
        max_weight = self._by_context(weight, np.maximum)
        top_id = self._by_context(
            np.where(weight == max_weight, self._token_id, self._token_id.max()),
            np.minimum,
        )
        return self._token_id == np.where(
            max_weight > self._others.likeliest, top_id, self._others.likeliest_id
        )

    def _by_context(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` by previous token and return the group's result for each bigram."""
        return reducer.reduceat(values, self._starts)[self._context]
