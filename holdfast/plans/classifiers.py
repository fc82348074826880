"""Jobs that train baseline classifiers and run a small-scale catastrophic forgetting experiment."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, lit, try_divide, when

from holdfast.errors import require_columns
from holdfast.models import baselines, softmax
from holdfast.models.schedule import Convergence
from holdfast.operators import mixing
from holdfast.operators.sampling import assign_nested_samples
from holdfast.operators.scoring import held_out
from holdfast.session import run_concurrently, create_local_df
from holdfast.sources.csv_files import to_file_name
from holdfast.sources.outputs import Output, Tables, fingerprint
from holdfast.sources.storage import materialize, write_table
from holdfast.tasks import Task

TARGET_RETENTION = 0.8

# Replay percentages trained in one pass per search step. Three probes narrow the range to a quarter.
_PROBES_PER_STEP = 3
_LOG_SCHEMA = "log_id bigint, run string, step bigint, epoch double, loss double, eval_loss double"


def train_baseline(
    examples: DataFrame,
    task: Task,
    classifier: Estimator,
    output: str,
    label: Column | None = None,
) -> Tables:
    """Fit on the training split, save the ``model``, then reload it to predict the validation and test splits.

    Writes the ``predictions`` and their ``accuracy`` per split. ``label`` is each row's canonical label and
    defaults to the task's target. Rows whose label is not a valid class are predicted but excluded from accuracy.
    """
    require_columns(
        examples, ["example_id", "split", *task.columns], f"dataset {task.name}"
    )
    target = baselines.class_index(
        task, task.target() if label is None else label
    ).alias("target")
    features_df = materialize(
        baselines.with_hashed_words(examples, task).select(
            "example_id", "split", "words", target
        )
    )
    with Output(examples.sparkSession, output).publish() as folder:
        baselines.fit_baseline(
            mixing.filter_training_rows(features_df), task, classifier
        ).save(f"{folder}/model")
        model = PipelineModel.load(f"{folder}/model")
        predicted_df = baselines.predict(
            model, features_df.where("split IN ('val', 'test')"), task
        )
        predictions_df = write_table(predicted_df, f"{folder}/predictions")
        indexed_df = predictions_df.withColumn(
            "choice", baselines.class_index(task, col("prediction"))
        )
        return {
            "predictions": predictions_df,
            "accuracy": write_table(
                _compute_accuracy(indexed_df, "split"), f"{folder}/accuracy"
            ),
        }


class ForgettingExperiment:
    """Train a classifier on two tasks in sequence, optionally replaying a percentage of the first task's data.

    Each run trains until the validation loss on its own task converges. Runs are saved with their logs under
    ``<output>/runs`` and are reused as long as their data and settings are unchanged.
    """

    def __init__(
        self,
        first: DataFrame,
        second: DataFrame,
        first_task: Task,
        second_task: Task,
        output: str,
        settings: Convergence = Convergence(),
    ):
        self._spark = first.sparkSession
        self._output = output
        self._settings = settings
        self._first_name = first_task.name
        self._second_name = second_task.name

        def encode(examples: DataFrame, task: Task, task_index: int) -> DataFrame:
            return materialize(
                softmax.encode_examples(
                    mixing.prepare_dataset(examples, task), task, task_index
                )
            )

        self._first, self._second = run_concurrently(
            self._spark,
            partial(encode, first, first_task, 0),
            partial(encode, second, second_task, 1),
        )
        train_val_dfs = [
            df.where("split IN ('train', 'val')") for df in (self._first, self._second)
        ]
        self._first_content, self._second_content = fingerprint(*train_val_dfs)

    def first_stage(self) -> str:
        """Return the folder of the run trained from scratch on the first task, training it if needed."""
        return self._runs({self._first_name: 0}, None)[self._first_name]

    def second_stages(self, percents: Mapping[str, float]) -> dict[str, str]:
        """Return the folders of runs fine-tuned from the saved first stage, each with its given replay percentage."""
        return self._runs(percents, self.first_stage())

    def compare(self, percent: float = mixing.REPLAY_PERCENT) -> Tables:
        """Train the second stage with and without replay.

        Writes each run's predicted ``letters`` for the first task's test set and the resulting ``scores``.
        """
        runs = {self._first_name: self.first_stage()}
        runs |= self.second_stages(
            {self._second_name: 0, f"{self._second_name}-replay": percent}
        )
        with Output(self._spark, f"{self._output}/comparison").publish() as folder:
            letters_df = write_table(
                self._answers(held_out(self._first), runs), f"{folder}/letters"
            )
            accuracy_df = _compute_accuracy(letters_df, "run")
            is_second_stage = col("run") != self._first_name
            retention = try_divide(
                "accuracy",
                accuracy_df.where(~is_second_stage).agg(F.max("accuracy")).scalar(),
            )
            scores_df = accuracy_df.withColumns(
                {
                    "parent_run": when(is_second_stage, self._first_name),
                    "retention": when(is_second_stage, retention),
                }
            )
            return {
                "letters": letters_df,
                "scores": write_table(scores_df, f"{folder}/scores"),
            }

    def search_replay(self, target: float = TARGET_RETENTION) -> Tables:
        """Find the smallest integer replay percentage that retains ``target`` of the first task's accuracy.

        Narrows the range between an insufficient and a sufficient percentage, assuming that retention
        increases with replay. Selection uses the validation split, so the test metrics are unbiased.
        Writes the ``trials``; none is marked ``chosen`` if even full replay misses the target.
        """
        baseline = self._accuracies({self._first_name: self.first_stage()})[
            self._first_name
        ]
        trials: dict[int, dict[str, float]] = {}

        def compute_retention(percent: int, split: str) -> float | None:
            return (
                trials[percent][split] / baseline[split]
                if baseline.get(split)
                else None
            )

        probes, best_percent = [0, 100, *_get_probe_points(0, 100)], None
        while probes:
            percent_by_run = {
                f"{self._second_name}-replay{percent}": percent for percent in probes
            }
            trials |= {
                percent_by_run[run]: scores
                for run, scores in self._accuracies(
                    self.second_stages(percent_by_run)
                ).items()
            }
            best_percent = min(
                (
                    percent
                    for percent in trials
                    if (compute_retention(percent, "val") or 0) >= target
                ),
                default=None,
            )
            probes = (
                _get_probe_points(
                    max(percent for percent in trials if percent < best_percent),
                    best_percent,
                )
                if best_percent
                else []
            )

        rows = [
            (
                percent,
                scores.get("val"),
                compute_retention(percent, "val"),
                scores.get("test"),
                compute_retention(percent, "test"),
            )
            for percent, scores in sorted(trials.items())
        ]
        schema = "percent int, val_accuracy double, val_retention double, test_accuracy double, test_retention double"
        report_df = create_local_df(self._spark, rows, schema).withColumns(
            {
                "target": lit(float(target)),
                "sufficient": coalesce("val_retention", lit(0)) >= target,
                "chosen": col("percent").eqNullSafe(best_percent),
            }
        )
        with Output(self._spark, f"{self._output}/search").publish() as folder:
            return {"trials": write_table(report_df, folder)}

    def _runs(
        self, percents: Mapping[str, float], parent: str | None
    ) -> dict[str, str]:
        """Return the folder of each run. Runs not yet saved are trained together on nested samples."""
        outputs = {
            run: Output(self._spark, f"{self._output}/runs/{to_file_name(run)}")
            for run in percents
        }
        metadata = {
            "parent": parent,
            "data": self._second_content if parent else self._first_content,
        }
        metadata = {
            run: {"percent": percent, **metadata, **asdict(self._settings)}
            for run, percent in percents.items()
        }
        folders = {run: outputs[run].finished(**metadata[run]) for run in percents}
        pending_runs = [run for run, folder in folders.items() if not folder]
        if not pending_runs:
            return folders

        replay_percents = [percents[run] for run in pending_runs]
        task_df = self._second if parent else self._first
        train_df = mixing.filter_training_rows(task_df).withColumn(
            "min_percent", lit(0)
        )
        if any(replay_percents):
            replay_df = assign_nested_samples(
                mixing.filter_training_rows(self._first),
                [*filter(None, replay_percents)],
                self._settings.seed,
            )
            train_df = train_df.union(replay_df.where("min_percent IS NOT NULL"))
        initial_weights = self._weights(parent) if parent else softmax.init_weights()
        states = softmax.train(
            train_df,
            task_df.where("split = 'val'"),
            initial_weights,
            self._settings,
            replay_percents,
        )

        def save_run(run: str, state: softmax.TrainingState) -> str:
            log_rows = [(log_id, run, *row) for log_id, row in enumerate(state.log)]
            with outputs[run].publish(**metadata[run]) as folder:
                softmax.save_weights(self._spark, state.weights, f"{folder}/weights")
                create_local_df(self._spark, log_rows, _LOG_SCHEMA).write.parquet(
                    f"{folder}/log"
                )
            return folder

        save_jobs = [partial(save_run, *pair) for pair in zip(pending_runs, states)]
        return folders | dict(
            zip(pending_runs, run_concurrently(self._spark, *save_jobs))
        )

    def _weights(self, folder: str):
        return softmax.load_weights(self._spark, f"{folder}/weights")

    def _answers(self, examples: DataFrame, runs: Mapping[str, str]) -> DataFrame:
        models = run_concurrently(
            self._spark, *[partial(self._weights, folder) for folder in runs.values()]
        )
        return softmax.with_probabilities(examples, models).select(
            get(lit(list(runs)), "model_no").alias("run"),
            "example_id",
            get(lit(list(softmax.LETTERS)), "choice").alias("letter"),
            "split",
            "choice",
            "target",
        )

    def _accuracies(self, runs: Mapping[str, str]) -> dict[str, dict[str, float]]:
        predictions_df = self._answers(
            self._first.where("split IN ('val', 'test')"), runs
        )
        scores = _compute_accuracy(predictions_df, "run", "split").collect()
        return {
            run: {row.split: row.accuracy for row in scores if row.run == run}
            for run in runs
        }


def _compute_accuracy(predictions: DataFrame, *group_cols: str) -> DataFrame:
    counts_df = predictions.groupBy(*group_cols).agg(
        count("target").alias("n_labelled"),
        expr("count_if(choice = target) AS n_correct"),
    )
    return counts_df.withColumn("accuracy", try_divide("n_correct", "n_labelled"))


def _get_probe_points(low: int, high: int) -> Sequence[int]:
    """Return evenly spaced integers strictly between ``low`` and ``high``."""
    n_intervals = _PROBES_PER_STEP + 1
    return sorted(
        {low + (high - low) * index // n_intervals for index in range(1, n_intervals)}
        - {low}
    )
