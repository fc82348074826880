"""Jobs that convert mixed-task training folders into text corpora and tokenized trainer inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    array_size,
    bool_or,
    broadcast,
    col,
    count,
    isnull,
    lit,
    size,
    when,
    zeroifnull,
)

from holdfast.errors import InputError, MissingColumnsError, require_empty
from holdfast.models.tokenizers import RunTokenizer
from holdfast.models.vocabularies import Tokenizers
from holdfast.operators import mixing, routing
from holdfast.operators.lineage import with_parent
from holdfast.operators.ordering import number_rows
from holdfast.operators.routing import FOLDER_SPLIT_KEYS
from holdfast.operators.sampling import DEFAULT_SEED
from holdfast.operators.skew import is_broadcastable, join_skewed
from holdfast.operators.tokens import MAX_LENGTH, tokenize
from holdfast.plans.datasets import write_replay_variants
from holdfast.sources.csv_files import require_header
from holdfast.sources.csv_records import select_columns
from holdfast.sources.datasets import read_dataset, read_split_files
from holdfast.sources.outputs import Output, Tables, fingerprint
from holdfast.sources.storage import frees_scratch, materialize, write_table
from holdfast.tasks import TASKS, Task, by_task

_TRAINER_SPLITS = ("train", "val")


@frees_scratch
def route_rows(mixed: DataFrame, output: str, tasks: Sequence[Task] = TASKS) -> Tables:
    """Write the ``routed`` rows partitioned by folder and split, with files in input order."""
    routed_df = routing.route(mixed, tasks)
    with Output(mixed.sparkSession, output).publish() as folder:
        return {
            "routed": write_table(routed_df, f"{folder}/routed", *FOLDER_SPLIT_KEYS)
        }


@frees_scratch
def build_corpus(
    mixed: DataFrame, output: str, tasks: Sequence[Task] = TASKS, strict: bool = False
) -> Tables:
    """Write each folder's training and validation texts to ``corpus``, numbered in input order.

    A folder with an unknown tag in either split is excluded entirely, and its unknown tags are listed in
    ``rejected``. With ``strict``, the job fails instead.
    """
    train_val_df = routing.select_trainer_splits(mixed)
    available_tasks = routing.get_available_tasks(train_val_df, tasks)
    with Output(mixed.sparkSession, output).publish() as folder:
        rejected_df = write_table(
            routing.find_unregistered_tags(train_val_df, tasks), f"{folder}/rejected"
        )
        if strict:
            routing.require_registered(rejected_df)
        numbered_df = number_rows(
            _exclude_rejected_folders(train_val_df, rejected_df),
            FOLDER_SPLIT_KEYS,
            ["row_id"],
        )
        corpus_df = routing.render_mixed(
            numbered_df, available_tasks, [*FOLDER_SPLIT_KEYS, "row_no"]
        )
        return {
            "corpus": write_table(corpus_df, f"{folder}/corpus", *FOLDER_SPLIT_KEYS),
            "rejected": rejected_df,
        }


def read_training_folders(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    tasks: Sequence[Task] = TASKS,
) -> DataFrame:
    """Read ``train.csv`` and ``val.csv`` from ``folders`` under ``root`` into one DataFrame in a single scan.

    Each file must be well-formed and include the columns required by the tasks it contains.
    """
    csv = require_header(
        read_split_files(spark, root, folders, _TRAINER_SPLITS, required=True),
        ["dataset"],
    )
    fields = list(
        dict.fromkeys(["dataset", *[field for task in tasks for field in task.columns]])
    )
    records_df = select_columns(
        csv, fields, "file_path", "header", *FOLDER_SPLIT_KEYS
    ).withColumnRenamed("row_no", "row_id")
    missing_cols = array_except(
        by_task(tasks, lambda task: lit(list(task.columns))), "header"
    )
    mixed_df = materialize(
        routing.with_task(records_df)
        .withColumn("missing", missing_cols)
        .drop("task", "header")
    )
    invalid_files_df = (
        mixed_df.where("size(missing) > 0").select("file_path", "missing").distinct()
    )
    require_empty(
        invalid_files_df,
        MissingColumnsError,
        "files lack the columns of their rows' tasks",
    )
    return mixed_df.drop("file_path", "missing")


@frees_scratch
def build_corpus_from_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    output: str,
    tasks: Sequence[Task] = TASKS,
    strict: bool = False,
) -> Tables:
    """Run :func:`build_corpus` on CSV training folders."""
    return build_corpus(
        read_training_folders(spark, root, folders, tasks), output, tasks, strict
    )


@frees_scratch
def replay_variant_to_corpus(
    base: DataFrame,
    earlier: DataFrame,
    output: str,
    base_task: Task,
    earlier_task: Task,
    percent: float = mixing.REPLAY_PERCENT,
    seed: int = DEFAULT_SEED,
) -> Tables:
    """Mix two source datasets into a replay variant in ``<output>/variant``, then build its ``corpus``.

    An existing complete variant is reused if it was sampled from the same inputs with the same settings.
    """
    spark = base.sparkSession
    name = f"{base_task.name}-replay"
    base = mixing.prepare_dataset(base, base_task)
    earlier = mixing.prepare_dataset(earlier, earlier_task)
    variant_output = Output(spark, f"{output}/variant").apart_from([base, earlier])
    metadata = {
        "name": name,
        "percent": percent,
        "seed": seed,
        "inputs": fingerprint(base, earlier),
    }
    if not variant_output.finished(**metadata):
        with variant_output.publish(**metadata) as folder:
            write_replay_variants(base, earlier, folder, {name: percent}, seed)

    schema = mixing.union_by_name([base, earlier]).schema
    variant_df = read_dataset(
        spark, variant_output.current(), name, schema, _TRAINER_SPLITS
    )
    passthrough_cols = ["split", "row_no", "dataset", "example_id"]
    corpus_df = routing.render_mixed(
        routing.select_trainer_splits(variant_df),
        [base_task, earlier_task],
        passthrough_cols,
    )
    with Output(spark, f"{output}/corpus").publish(**metadata) as folder:
        return {"corpus": write_table(corpus_df, folder, "split")}


def plan_folders(
    mixed: DataFrame,
    families: DataFrame,
    checkpoints: Sequence[str],
    tasks: Sequence[Task] = TASKS,
) -> DataFrame:
    """Return each folder's ``parent_run``, ``status`` (``ready`` or the first failed check) and ``n_rows``."""
    is_unknown_task = col("split").isin(*_TRAINER_SPLITS) & ~routing.is_registered(
        tasks
    )
    by_folder = routing.with_task(mixed).groupBy("folder")
    folders_df = by_folder.agg(
        bool_or(is_unknown_task).alias("has_strays"), count("*").alias("n_rows")
    )
    status = (
        when(col("has_strays"), "unknown_task")
        .when(isnull("parent_run"), "no_parent")
        .when(col("parent_run").isin(list(checkpoints)), "ready")
        .otherwise("no_checkpoint")
    )
    lineage_df = with_parent(folders_df, families, "folder")
    return materialize(
        lineage_df.select("folder", "parent_run", status.alias("status"), "n_rows")
    )


@frees_scratch
def prepare_finetune_inputs(
    mixed: DataFrame,
    families: DataFrame,
    tokenizers: Tokenizers,
    output: str,
    tasks: Sequence[Task] = TASKS,
    folders: Sequence[str] | None = None,
    max_length: int | None = MAX_LENGTH,
    strict: bool = False,
) -> Tables:
    """Write ``tokens`` for each ready folder using its parent run's tokenizer, plus a ``summary`` of all folders.

    ``folders`` restricts the job to a subset. With ``strict``, the job fails if any folder is not ready.
    """
    mixed = mixed if folders is None else mixed.where(col("folder").isin(list(folders)))
    available_tasks = routing.get_available_tasks(
        routing.select_trainer_splits(mixed), tasks
    )
    plan_df = plan_folders(mixed, families, tokenizers.runs, tasks)
    if strict:
        require_empty(
            plan_df.where("status <> 'ready'"),
            InputError,
            "folders are not ready for tuning",
        )

    ready_df = join_skewed(
        routing.select_trainer_splits(mixed),
        plan_df.where("status = 'ready'"),
        ["folder"],
        "n_rows",
        ["row_id"],
    )
    texts_df = routing.render_mixed(
        ready_df, available_tasks, [*FOLDER_SPLIT_KEYS, "row_id", "parent_run"]
    )
    encoded_df = tokenize(
        texts_df, RunTokenizer(tokenizers, col("parent_run")), max_length
    )
    known_ids = array_remove(
        "input_ids", lit(tokenizers.unknown_id(col("parent_run"))).cast("bigint")
    )
    n_unknown = zeroifnull(size("input_ids") - array_size(known_ids)).cast("bigint")
    encoded_df = encoded_df.withColumn("n_unknown", n_unknown).drop("parent_run")
    aggregations = {
        "n_train": "count_if(split = 'train')",
        "n_validation": "count_if(split = 'validation')",
        "train_tokens": "sum(if(split = 'train', size(input_ids), 0))",
        "validation_tokens": "sum(if(split = 'validation', size(input_ids), 0))",
        "unknown_tokens": "sum(n_unknown)",
    }
    with Output(mixed.sparkSession, output).publish(max_length=max_length) as folder:
        tokens_df = write_table(encoded_df, f"{folder}/tokens", *FOLDER_SPLIT_KEYS)
        counts_df = tokens_df.groupBy("folder").agg(
            *[F.expr(f"{expr} AS {name}") for name, expr in aggregations.items()]
        )
        total_exprs = [
            f"if(status = 'ready', coalesce({name}, 0), NULL) AS {name}"
            for name in aggregations
        ]
        summary_df = plan_df.join(counts_df, "folder", "left").selectExpr(
            "folder", "parent_run", "status", *total_exprs
        )
        return {
            "tokens": tokens_df,
            "summary": write_table(summary_df, f"{folder}/summary"),
        }


@frees_scratch
def tokenize_datasets(
    texts: DataFrame,
    families: DataFrame,
    tokenizers: Tokenizers,
    output: str,
    max_length: int | None = None,
) -> Tables:
    """Tokenize each dataset with its parent run's tokenizer and write ``tokens`` partitioned by dataset and split.

    Datasets without a parent run, or whose parent has no tokenizer, are listed in ``skipped``.
    """
    parent_run = col("parent_run")
    status = when(parent_run.isNull(), "no_parent").when(
        ~parent_run.isin(tokenizers.runs), "no_tokenizer"
    )
    plan_df = materialize(
        with_parent(texts.groupBy("dataset").count(), families, "dataset").withColumn(
            "status", status
        )
    )
    ready_df = join_skewed(
        texts, plan_df.where("status IS NULL"), ["dataset"], "count", ["example_id"]
    )
    encoded_df = tokenize(
        ready_df.drop("count", "status"),
        RunTokenizer(tokenizers, parent_run),
        max_length,
    )
    with Output(texts.sparkSession, output).publish(max_length=max_length) as folder:
        skipped_df = write_table(
            plan_df.where("status IS NOT NULL").drop("count"), f"{folder}/skipped"
        )
        return {
            "tokens": write_table(encoded_df, f"{folder}/tokens", "dataset", "split"),
            "skipped": skipped_df,
        }


def _exclude_rejected_folders(df: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rows whose folder is in the stored table ``rejected``. Folder sizes are only needed for a shuffle join."""
    if is_broadcastable(rejected):
        return df.join(broadcast(rejected), "folder", "left_anti")
    rejected_counts_df = materialize(
        df.groupBy("folder").count().join(rejected, "folder", "left_semi")
    )
    return join_skewed(
        df, rejected_counts_df, ["folder"], "count", ["row_id"], "left_anti"
    )
