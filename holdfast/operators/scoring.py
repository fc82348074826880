"""Key-based scoring: accuracy and retention from each run's latest answer to each gold example.

This module and those that build on it share three schemas:

* *gold*: ``(example_id, label)``, one row per test example.
* *answers*: ``(run, example_id, prediction)``, at most one row per run and example.
* *graded*: the answers with ``in_gold``, ``label``, the normalized ``answer`` and ``correct``. Answers
  with no gold match are kept as incorrect, so a run with only unmatched answers is still listed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    expr,
    isnotnull,
    lit,
    max_by,
    try_divide,
    when,
    xxhash64,
)

from holdfast.errors import MisalignedAnswersError, require_columns, require_empty
from holdfast.functions.answers import extract_answer, normalize_answer, is_correct
from holdfast.functions.numbers import row_count
from holdfast.operators.lineage import with_parent
from holdfast.operators.ordering import get_latest_records
from holdfast.operators.skew import (
    SHARD,
    cross_join_sharded,
    in_skewed_shard,
    in_shards,
    build_broadcast_lookup,
)
from holdfast.sources.storage import materialize
from holdfast.tasks import QA, Task

_GENERATION_COLUMNS = ("generation_id", "run", "example_id", "raw_generation")
_SHARDED_PAIR = ["example_id", "run", SHARD]


def held_out(examples: DataFrame) -> DataFrame:
    """Return the test split, or all rows if there is no ``split`` column."""
    return examples.where("split = 'test'") if "split" in examples.columns else examples


def get_gold_set(examples: DataFrame, task: Task = QA) -> DataFrame:
    """Return the test examples with their raw labels. Unlabelled examples are kept and always score as incorrect."""
    require_columns(examples, ["example_id", task.label_column], "gold examples")
    return held_out(examples).selectExpr(
        "example_id", f"`{task.label_column}` AS label"
    )


def extract_predictions(generations: DataFrame, task: Task = QA) -> DataFrame:
    """Replace ``raw_generation`` with the extracted ``prediction`` to avoid shuffling the full text."""
    require_columns(generations, _GENERATION_COLUMNS, "generations")
    return generations.withColumn(
        "prediction", extract_answer("raw_generation", task)
    ).drop("raw_generation")


def get_latest_answers(
    predictions: DataFrame, version_col: str = "prediction_id"
) -> DataFrame:
    """Return the latest answer per run and example, even if that answer is null."""
    require_columns(
        predictions, ["run", "example_id", "prediction", version_col], "predictions"
    )
    filtered = predictions.where("run IS NOT NULL")
    return filtered.groupBy("run", "example_id").agg(
        max_by("prediction", version_col).alias("prediction")
    )


def get_latest_answers_with_counts(
    predictions: DataFrame,
    version_col: str = "prediction_id",
    shard_by: Column | None = None,
) -> DataFrame:
    """Like :func:`get_latest_answers`, but add ``n_answers``, the number of distinct attempts per run and example.

    With ``shard_by``, an expression over ``example_id``, predictions are shuffled once and counted within each shard.
    Only skewed shards are pre-aggregated, so that no single task receives every attempt for a hot key.
    """
    require_columns(
        predictions, ["run", "example_id", "prediction", version_col], "predictions"
    )
    predictions = predictions.select("run", "example_id", version_col, "prediction")
    latest_prediction = max_by("prediction", version_col)
    if shard_by is None:
        return (
            predictions.distinct()
            .groupBy("run", "example_id")
            .agg(latest_prediction.alias("prediction"), count("*").alias("n_answers"))
        )

    is_skewed = in_skewed_shard(predictions, shard_by)
    # Pre-aggregated rows are unique per run and example, so any placeholder version makes them the latest.
    pre_aggregated = get_latest_answers_with_counts(
        predictions.where(is_skewed), version_col
    )
    pre_aggregated = pre_aggregated.withColumn(
        version_col, lit(0).cast(predictions.schema[version_col].dataType)
    )
    sharded = in_shards(
        predictions.where(~is_skewed).unionByName(
            pre_aggregated, allowMissingColumns=True
        ),
        shard_by,
    )
    # Duplicates share a rank. The window's sort is reused by the aggregation and by a join on the same keys.
    rank = dense_rank().over(
        Window.partitionBy(*_SHARDED_PAIR).orderBy(version_col, "prediction")
    )
    ranked = sharded.withColumn("n_answers", coalesce("n_answers", rank))
    return ranked.groupBy(*_SHARDED_PAIR).agg(
        latest_prediction.alias("prediction"), F.max("n_answers").alias("n_answers")
    )


def grade(answers: DataFrame, gold: DataFrame, task: Task = QA) -> DataFrame:
    """Left join each answer to its gold label and flag whether it is correct."""
    joined = answers.join(gold.withColumn("in_gold", lit(True)), "example_id", "left")
    normalized = joined.withColumns(
        {
            "in_gold": isnotnull("in_gold"),
            "answer": normalize_answer("prediction", task),
        }
    )
    return normalized.withColumn("correct", is_correct(col("answer"), "label"))


def compute_run_accuracy(graded: DataFrame, gold: DataFrame) -> DataFrame:
    """Compute each run's accuracy over all gold examples. Return no rows if ``gold`` is empty."""
    counts = graded.groupBy("run").agg(count_if("correct").alias("n_correct"))
    return with_accuracy(counts.withColumn("n_gold", row_count(gold)))


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Return ``(run, n_gold, n_correct, accuracy)`` for rows with a positive ``n_gold``."""
    scored = counts.where("n_gold > 0")
    return scored.selectExpr(
        "run", "n_gold", "n_correct", "try_divide(n_correct, n_gold) AS accuracy"
    )


def compute_run_retention(
    graded: DataFrame, gold: DataFrame, families: DataFrame
) -> DataFrame:
    """Add each run's parent and retention to the result of :func:`compute_run_accuracy`."""
    return with_retention(materialize(compute_run_accuracy(graded, gold)), families)


def with_retention(
    scores: DataFrame,
    families: DataFrame,
    join_keys: Sequence[str] = (),
    metric: str = "accuracy",
) -> DataFrame:
    """Add ``parent_run`` and ``retention``, the ratio of a run's ``metric`` to its parent's (1 means no loss).

    The parent row must also match on ``join_keys``. Retention is null if there is no match or the
    parent's metric is 0. ``scores`` is read twice, so pass a small or materialized DataFrame.
    """
    parent_scores = scores.selectExpr(
        "run AS parent_run", *join_keys, f"{metric} AS _of_parent"
    )
    joined = with_parent(scores, families).join(
        parent_scores, ["parent_run", *join_keys], "left"
    )
    return joined.select(
        *scores.columns,
        "parent_run",
        try_divide(metric, "_of_parent").alias("retention"),
    )


def coverage(graded: DataFrame, gold: DataFrame) -> DataFrame:
    """Count correct answers and missing, extra and repeated example ids per run.

    ``graded`` must be derived from :func:`get_latest_answers_with_counts`. ``n_extra`` counts attempts with
    null or unknown ids, and ``n_repeated`` counts attempts after the first for each gold example.
    """
    counts = graded.groupBy("run").agg(
        count_if("correct").alias("n_correct"),
        count_if("in_gold").alias("n_answered"),
        expr("sum(if(in_gold, 0, n_answers)) AS n_extra"),
        expr("sum(if(in_gold, n_answers - 1, 0)) AS n_repeated"),
    )
    return counts.withColumn("n_gold", row_count(gold)).selectExpr(
        "run",
        "n_gold",
        "n_correct",
        "n_gold - n_answered AS n_missing",
        "n_extra",
        "n_repeated",
    )


def require_aligned(run_coverage: DataFrame) -> None:
    """Raise unless every run in :func:`coverage` answered exactly the gold examples, once each."""
    misaligned = run_coverage.where("n_missing + n_extra + n_repeated > 0").drop(
        "n_gold", "n_correct"
    )
    require_empty(
        misaligned, MisalignedAnswersError, "answers do not match the gold examples"
    )


def align_with_gold(
    predictions: DataFrame, gold: DataFrame, task: Task = QA, strict: bool = False
) -> DataFrame:
    """Return one row per run and gold example (``paired`` or ``missing``), plus one per ``extra`` answer.

    With ``strict``, raise if any run has missing, extra or repeated examples. Gold and answers are co-partitioned by
    example, so each run-example row is generated in the partition that joins it and is never shuffled. If the run names
    can be broadcast and have no hash collisions, answers are shuffled with the hash in place of the name.
    """
    require_columns(
        predictions, ["run", "example_id", "prediction", "prediction_id"], "predictions"
    )
    if strict:
        require_aligned(
            coverage(
                grade(get_latest_answers_with_counts(predictions), gold, task), gold
            )
        )
    run_hash = when(isnotnull("run"), xxhash64("run"))
    if (run_lookup := build_broadcast_lookup(predictions, "run", run_hash)) is None:
        return _align_in_shards(
            predictions, predictions.select("run").distinct(), gold, task
        )
    aligned = _align_in_shards(
        predictions.withColumn("run", run_hash),
        run_lookup.selectExpr("_code AS run"),
        gold,
        task,
    )
    decoded = aligned.withColumnRenamed("run", "_code").join(
        broadcast(run_lookup), "_code", "left"
    )
    return decoded.select(aligned.columns)


def _align_in_shards(
    predictions: DataFrame, runs: DataFrame, gold: DataFrame, task: Task
) -> DataFrame:
    # Cast to a common type, since equal ids of different types would hash to different shards.
    id_type = (
        gold.select("example_id")
        .union(predictions.select("example_id"))
        .schema[0]
        .dataType
    )
    shard_key = col("example_id").cast(id_type)
    answers = get_latest_answers_with_counts(
        predictions.where("example_id IS NOT NULL"), shard_by=shard_key
    )
    expected = cross_join_sharded(gold, shard_key, runs, keep_shard=True)
    return (
        expected.withColumn("due", lit(True))
        .join(answers, _SHARDED_PAIR, "full")
        .select(
            "run",
            "example_id",
            expr(
                "CASE WHEN due IS NULL THEN 'extra' WHEN n_answers IS NULL THEN 'missing' ELSE 'paired' END AS status"
            ),
            "prediction",
            col("label").alias(task.label_column),
            expr("coalesce(n_answers, 0) AS n_answers"),
            is_correct(normalize_answer("prediction", task), "label").alias("correct"),
        )
    )


def audit_prompt_echo(
    generations: DataFrame, gold: DataFrame, task: Task = QA
) -> DataFrame:
    """Compare each run's score for answers extracted from the full text and from the continuation only.

    A generation starts with the echoed prompt, which is ``prompt_chars`` long. An answer marker inside
    the prompt takes precedence over the model's actual answer.
    """
    require_columns(generations, [*_GENERATION_COLUMNS, "prompt_chars"], "generations")
    echo_length = (
        "least(greatest(coalesce(prompt_chars, 0), 0), octet_length(raw_generation))"
    )
    continuation = expr(f"substring(raw_generation, {echo_length} + 1)")
    extracted = generations.select(
        "run",
        "example_id",
        "generation_id",
        extract_answer("raw_generation", task).alias("whole"),
        extract_answer(continuation, task, marker=None).alias("own"),
    )

    def count_correct(prediction_col: str) -> Column:
        return count_if(is_correct(normalize_answer(prediction_col, task), "label"))

    joined = get_latest_records(extracted, ["run", "example_id"], "generation_id").join(
        gold, "example_id"
    )
    return joined.groupBy("run").agg(
        count("*").alias("n_generations"),
        expr("count_if(whole <> own) AS n_changed"),
        count_correct("whole").alias("correct_whole"),
        count_correct("own").alias("correct_continuation"),
    )
