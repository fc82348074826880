"""Queries that import, profile, split and mix datasets."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import mixing, profiles, uploads
from holdfast.plans import datasets
from holdfast.plans import uploads as upload_jobs
from holdfast.queries import inputs
from holdfast.sources.storage import scratch_path
from holdfast.sources.tables import read_table, read_texts
from holdfast.tasks import QA, STRESS, TASKS


def import_dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import, tag and number the records of all well-formed uploads. Malformed files are quarantined."""
    files = read_texts(spark, data_dir, "dataset_files")
    examples = datasets.import_files(files, scratch_path(spark, "import"))["examples"]
    return examples.select(
        "file_path", "row_no", "dataset", "split", *inputs.MIXED_FIELDS
    )


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's header against each job's required columns, and report any that are missing."""
    return uploads.check_headers(read_table(spark, data_dir, "dataset_files"))


def csv_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded file is well-formed and, if not, its first parse error and line number."""
    return upload_jobs.build_fault_report(inputs.read_uploads(spark, data_dir))


def mix_dataset_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a replay variant for each uploaded pair of datasets, preserving their columns, and read it back."""
    return upload_jobs.mix_dataset_folders(
        inputs.read_uploads(spark, data_dir), scratch_path(spark, "mixes")
    )["variants"]


def split_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-split both datasets 65/25/10, write them to CSV and read them back."""
    tables = datasets.split_datasets(
        _read_source_tables(spark, data_dir), scratch_path(spark, "splits")
    )
    return mixing.union_by_name(
        tables[task.name].selectExpr(
            f"'{task.name}' AS dataset",
            "example_id",
            f"{task.label_column} AS label",
            "split AS new_split",
        )
        for task in TASKS
    )


def tag_and_rewrite_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag both datasets with their names, write them to CSV and read them back."""
    examples = datasets.tag_and_rewrite(
        _read_source_tables(spark, data_dir), scratch_path(spark, "tagged")
    )["examples"]
    return examples.select(
        "dataset", "example_id", "split", "topic", *inputs.MIXED_FIELDS
    )


def publish_replay_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stress dataset with a 15 percent replay sample of the QA task appended to its training rows."""
    base = inputs.source(spark, data_dir, STRESS)
    replay = inputs.source(spark, data_dir, QA)
    variant = datasets.publish_replay_variant(
        base, replay, scratch_path(spark, "variant"), "stress-replay"
    )["variant"]
    return variant.select(
        "split", "row_no", "dataset", "example_id", *inputs.MIXED_FIELDS
    )


def replay_fraction_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 1, 5, 15 and 50 percent replay variants, and return the smallest that contains each candidate row."""
    base = inputs.source(spark, data_dir, STRESS)
    replay = inputs.source(spark, data_dir, QA)
    return datasets.sweep_replay_shares(
        base, replay, scratch_path(spark, "sweep"), STRESS.name
    )["samples"]


def split_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each split's row count and its share of the dataset."""
    return profiles.split_shares(inputs.read_source_examples(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw labels per split and for the whole dataset, most frequent first."""
    return profiles.compute_label_distribution(
        inputs.read_source_examples(spark, data_dir, label=inputs.raw_label)
    )


def mix_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training folder's row count before and after mixing."""
    return profiles.compute_mix_sizes(read_table(spark, data_dir, "mixed_examples"))


def _read_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, table)
        for name, table in inputs.SOURCE_TABLES.items()
    }
