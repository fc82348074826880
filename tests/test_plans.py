"""Tests for physical plan properties that only matter at scale."""

import re

import pytest

from holdfast.operators import routing, scoring
from holdfast.queries import corpus, inputs, logs, steps
from holdfast.queries.catalog import QUERIES
from holdfast.sources.tables import read_table
from holdfast.tasks import TASKS
from tests.support import physical_plan

# These queries call a tokenizer, a model or a numerical kernel, or list and read their own output files. All other
# queries run entirely in the JVM.
PYTHON_QUERY_PATTERN = re.compile(
    "generat(e|ion$)|token|truncation|finetune|learn|sufficient|checkpoint|attach|agreement|bootstrap|stream_run"
    "|transfer|mix_dataset_folders|publish_run_folders|variant_sink|variant_to_corpus"
)


@pytest.fixture
def plans_of(spark, empty_dir, monkeypatch):
    """Return a function that captures the physical plans of a query's result and of every DataFrame it writes."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def record_plan_and_write(df):
        plans.append(physical_plan(df))
        return original_write(df)

    def capture_plans(query):
        monkeypatch.setattr(df_class, "write", property(record_plan_and_write))
        result_df = query(spark, empty_dir)
        return "\n".join([*plans, physical_plan(result_df)])

    return capture_plans


@pytest.mark.parametrize("name", QUERIES)
def test_queries_avoid_cross_joins_and_row_at_a_time_udfs(plans_of, name):
    plans = plans_of(QUERIES[name])
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans)
    assert PYTHON_QUERY_PATTERN.search(name) or not re.search(
        "Python|Pandas|Arrow", plans
    )


@pytest.mark.parametrize(
    "query", [corpus.render_prompts, corpus.tokenize_corpus, steps.batch_generate]
)
def test_rendering_tokenization_and_generation_do_not_shuffle(spark, odd_dir, query):
    assert "Exchange" not in physical_plan(query(spark, odd_dir))


def test_mixed_table_is_rendered_in_single_scan(spark, odd_dir):
    plan = physical_plan(
        routing.render_mixed(
            read_table(spark, odd_dir, "mixed_examples"), TASKS, ["row_id"]
        )
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    gold_plan = physical_plan(inputs.read_gold(spark, odd_dir))
    assert "EqualTo(split,test)" in gold_plan and "context" not in gold_plan
    best_step_plan = physical_plan(logs.best_eval_step(spark, odd_dir))
    assert (
        "IsNotNull(eval_loss)" in best_step_plan and "grad_norm" not in best_step_plan
    )


def test_predictions_are_extracted_and_partially_aggregated_before_shuffle(
    spark, odd_dir
):
    predictions_df = scoring.extract_predictions(
        read_table(spark, odd_dir, "generations")
    )
    post_shuffle, pre_shuffle = physical_plan(
        scoring.get_latest_answers(predictions_df, "generation_id")
    ).split("Exchange")
    assert "partial_max_by" in pre_shuffle and "raw_generation" not in post_shuffle


def test_alignment_shuffles_predictions_once_and_never_shuffles_run_example_pairs(
    spark, as_on_a_cluster
):
    predictions_df = spark.range(9000).selectExpr(
        "id prediction_id", "string(id % 3) run", "id example_id", "'A' prediction"
    )
    plan = physical_plan(
        scoring.align_with_gold(
            predictions_df,
            spark.range(9000).selectExpr("id AS example_id", "'yes' AS label"),
        )
    )
    assert not re.search(r"Exchange hashpartitioning\([^)]*example_id|Broadcast", plan)
    # One shuffle each for the predictions and the gold labels, and two for the run names.
    assert plan.count("Exchange") == 4


def test_row_numbering_shuffles_once_even_without_broadcast(
    spark, odd_dir, as_on_a_cluster
):
    post_join_plan = physical_plan(steps.row_ordinal(spark, odd_dir)).split("Join")[0]
    assert "Window" in post_join_plan and "Exchange" not in post_join_plan


def test_row_numbering_scans_input_twice(plans_of):
    assert plans_of(steps.row_ordinal).count("ReadSchema: struct<row_id") == 2


def test_positional_scoring_does_not_materialize_predictions(
    spark, odd_dir, monkeypatch
):
    df_class = type(spark.range(0))
    written_columns = []
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(
            lambda df: written_columns.append(set(df.columns)) or original_write(df)
        ),
    )
    QUERIES["score_result_folders"](spark, odd_dir)
    assert written_columns and not any(
        "prediction" in columns and "n_rows" not in columns
        for columns in written_columns
    )
