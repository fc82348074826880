"""Jobs that import, split, tag and mix datasets."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.errors import require_columns
from holdfast.functions.text import null_if_empty
from holdfast.operators import mixing, uploads
from holdfast.operators.ordering import number_rows
from holdfast.operators.profiles import split_shares
from holdfast.operators.sampling import (
    DEFAULT_SEED,
    SPLIT_WEIGHTS,
    assign_nested_samples,
    split_by_ratio,
)
from holdfast.session import run_concurrently
from holdfast.sources.csv_files import read_folder
from holdfast.sources.csv_records import CsvFiles
from holdfast.sources.datasets import read_back_dataset, write_dataset, write_datasets
from holdfast.sources.outputs import Output, Tables
from holdfast.sources.storage import frees_scratch, write_table
from holdfast.tasks import TASKS, Task

SWEEP_PERCENTS = (1, 5, 15, 50)
_STORED_ORDER = ["replayed", "example_id"]


@frees_scratch
def import_files(
    files: DataFrame, output: str, tasks: Sequence[Task] = TASKS
) -> Tables:
    """Parse ``(file_path, csv_text)`` uploads into ``examples`` and list invalid files in ``quarantine``."""
    return _import_csv_files(CsvFiles.from_texts(files), output, tasks)


@frees_scratch
def import_folder(
    spark: SparkSession, root: str, output: str, tasks: Sequence[Task] = TASKS
) -> Tables:
    """Import ``<root>/<upload>/<dataset>/<split>.csv`` files of any size. See :func:`import_files`."""
    return _import_csv_files(read_folder(spark, root), output, tasks)


def _import_csv_files(csv: CsvFiles, output: str, tasks: Sequence[Task]) -> Tables:
    spark = csv.files.sparkSession
    with Output(spark, output).publish() as folder:
        examples_df, quarantine_df = run_concurrently(
            spark,
            lambda: write_table(
                uploads.parse_files(csv, tasks),
                f"{folder}/examples",
                "dataset",
                "split",
            ),
            lambda: write_table(
                uploads.find_rejected_files(csv, tasks), f"{folder}/quarantine"
            ),
        )
    return {"examples": examples_df, "quarantine": quarantine_df}


def split_datasets(
    datasets: Mapping[str, DataFrame],
    output: str,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> Tables:
    """Divide each named dataset into exact-size splits, ignoring any existing split, and write them as CSV."""
    spark = next(iter(datasets.values())).sparkSession

    def split_and_write(name: str, folder: str) -> DataFrame:
        examples_df = split_by_ratio(datasets[name], weights, seed)
        write_dataset(examples_df, folder, name)
        return read_back_dataset(spark, folder, name, examples_df.schema)

    with Output(spark, output).apart_from(datasets.values()).publish(
        weights=dict(weights), seed=seed
    ) as folder:
        stored_dfs = run_concurrently(
            spark, *[partial(split_and_write, name, folder) for name in datasets]
        )
    return dict(zip(datasets, stored_dfs))


def tag_and_rewrite(datasets: Mapping[str, DataFrame], output: str) -> Tables:
    """Write each dataset as CSV tagged with its name. Return the reloaded ``examples`` and their split ``shares``."""
    spark = next(iter(datasets.values())).sparkSession
    tagged_dfs = {name: mixing.tag_source(df, name) for name, df in datasets.items()}

    def write_and_reload(name: str, folder: str) -> DataFrame:
        write_dataset(tagged_dfs[name], folder, name)
        return read_back_dataset(spark, folder, name, tagged_dfs[name].schema)

    with Output(spark, output).apart_from(datasets.values()).publish() as folder:
        shares_df, *stored_dfs = run_concurrently(
            spark,
            lambda: write_table(
                split_shares(mixing.union_by_name(tagged_dfs.values())),
                f"{folder}/shares.parquet",
            ),
            *[partial(write_and_reload, name, folder) for name in tagged_dfs],
        )
    return {"examples": mixing.union_by_name(stored_dfs), "shares": shares_df}


def write_replay_variants(
    base: DataFrame,
    earlier: DataFrame,
    folder: str,
    variants: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> Tables:
    """Write one dataset per variant: ``base`` with the given percentage of ``earlier`` appended to its training rows.

    Both inputs must come from :func:`holdfast.operators.mixing.prepare_dataset`. The samples are nested, and only
    the training split gains the columns of ``earlier``.
    Returns the variant ``sizes`` and a ``samples`` table with each candidate row's ``min_percent``.
    """
    return _write_variants(base, earlier, folder, variants, seed)[1]


def _write_variants(
    base: DataFrame,
    earlier: DataFrame,
    folder: str,
    variants: Mapping[str, float],
    seed: int,
) -> tuple[DataFrame, Tables]:
    for df in (base, earlier):
        require_columns(df, ["example_id", "split", "dataset"], "a dataset to mix")
    candidates_df = assign_nested_samples(
        mixing.filter_training_rows(earlier), list(variants.values()), seed
    )
    mixed_df = mixing.build_replay_mix(
        base, candidates_df.where("min_percent IS NOT NULL")
    )
    variant_filters = {
        name: mixing.in_variant(percent) for name, percent in variants.items()
    }
    train_df = mixing.filter_training_rows(mixed_df)
    non_train_df = base.where("split != 'train'")
    *_, sizes_df, samples_df = run_concurrently(
        base.sparkSession,
        lambda: write_datasets(
            train_df,
            folder,
            variant_filters,
            _STORED_ORDER,
            hidden=["replayed", "min_percent"],
        ),
        lambda: write_datasets(
            non_train_df, folder, dict.fromkeys(variants, lit(True)), ["example_id"]
        ),
        lambda: write_table(
            mixing.compute_variant_sizes(mixed_df, variant_filters),
            f"{folder}/sizes.parquet",
        ),
        lambda: write_table(
            candidates_df.select("example_id", "min_percent"),
            f"{folder}/samples.parquet",
        ),
    )
    return mixed_df, {"sizes": sizes_df, "samples": samples_df}


def publish_replay_variant(
    base: DataFrame,
    earlier: DataFrame,
    output: str,
    name: str,
    percent: float = mixing.REPLAY_PERCENT,
    seed: int = DEFAULT_SEED,
) -> Tables:
    """Publish one variant as in :func:`write_replay_variants`. Also return the ``variant``, numbered in write order."""
    with Output(base.sparkSession, output).apart_from([base, earlier]).publish(
        percent=percent, seed=seed
    ) as folder:
        mixed_df, reports = _write_variants(
            base, earlier, folder, {name: percent}, seed
        )
    normalized_cols = {
        name: null_if_empty(f"`{name}`")
        for name, dtype in mixed_df.dtypes
        if dtype == "string" and name != "split"
    }
    variant_df = (
        number_rows(mixed_df, ["split"], _STORED_ORDER)
        .withColumns(normalized_cols)
        .drop("replayed", "min_percent")
    )
    return {"variant": variant_df, **reports}


def sweep_replay_shares(
    base: DataFrame,
    earlier: DataFrame,
    output: str,
    family: str,
    percents: Sequence[float] = SWEEP_PERCENTS,
    seed: int = DEFAULT_SEED,
) -> Tables:
    """Publish variants named ``<family>-replay<percent>`` in a single pass, using :func:`write_replay_variants`."""
    variants = {f"{family}-replay{percent:g}": percent for percent in percents}
    with Output(base.sparkSession, output).apart_from([base, earlier]).publish(
        variants=variants, seed=seed
    ) as folder:
        return write_replay_variants(base, earlier, folder, variants, seed)
