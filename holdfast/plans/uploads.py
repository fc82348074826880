"""Jobs that process uploaded CSV files while preserving each file's schema.

They take :class:`~holdfast.sources.csv_records.CsvFiles`, built from a table of CSV texts or read from folders with
:func:`holdfast.sources.csv_files.read_folder`.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    map_from_entries,
    regexp_extract,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from holdfast.operators.generation import (
    GREEDY,
    CheckpointSet,
    GenerationSettings,
    generate_for_records,
    result_header,
)
from holdfast.operators.mixing import REPLAY_PERCENT, union_by_name
from holdfast.operators.ordering import number_sorted_rows
from holdfast.operators.sampling import DEFAULT_SEED
from holdfast.operators.skew import join_skewed
from holdfast.operators.uploads import rejection_reason
from holdfast.sources import csv_files
from holdfast.sources.csv_records import CsvFiles, get_cell_by_name, cells_of
from holdfast.sources.outputs import Output, Tables, write_tables
from holdfast.sources.storage import materialize, scratch_scope, write_table
from holdfast.tasks import QA, STRESS, Task

_SPLITS = ("train", "val", "test")
_SPLIT_FILE_PATTERN = r"\A([^/]+)/([^/]+)/([^/]+)\.csv\z"


def build_fault_report(csv: CsvFiles, strict: bool = False) -> DataFrame:
    """Report each file's status, its record count before any parse error, and the error's line number.

    With ``strict``, any parse error fails the job.
    """
    return (csv.strict() if strict else csv).files.drop("header")


def generate_result_files(
    csv: CsvFiles,
    checkpoints: CheckpointSet,
    run: str,
    output: str,
    settings: GenerationSettings = GREEDY,
    task: Task = QA,
) -> Tables:
    """Run inference on each ``test.csv`` and write it to the same path under ``results`` with three added columns.

    Returns the ``results`` read back from storage, and the ``rejected`` test files with their rejection reasons.
    """
    spark = csv.files.sparkSession
    test_csvs = csv.where(col("file_path").endswith("/test.csv")).with_columns(
        reason=rejection_reason(lit(list(task.inputs)))
    )
    accepted = test_csvs.where("reason IS NULL")
    with scratch_scope(spark), Output(spark, output).publish(run=run) as folder:
        rejected_files = test_csvs.files.where("reason IS NOT NULL").select(
            "file_path", "reason"
        )
        rejected = write_table(rejected_files, f"{folder}/rejected")
        records = accepted.records().select(
            "file_path", "n_records", "row_no", "header", cells_of().alias("cells")
        )
        results = generate_for_records(records, checkpoints, run, settings, task)
        header_only = accepted.files.where("n_records = 0").select(
            "file_path", "n_records", result_header().alias("header")
        )
        csv_files.write_records(
            union_by_name([results, header_only]), f"{folder}/results"
        )
    written = csv_files.read_written(spark, f"{folder}/results").records()
    return {
        "results": written.select(
            "file_path", "row_no", "header", cells_of().alias("cells")
        ),
        "rejected": rejected,
    }


def mix_dataset_folders(
    csv: CsvFiles,
    output: str,
    percent: float = REPLAY_PERCENT,
    seed: int = DEFAULT_SEED,
    base_dataset: str = STRESS.name,
    replay_dataset: str = QA.name,
) -> Tables:
    """Publish ``variants/UPLOAD/<base_dataset>-replay`` for each upload with well-formed files for both datasets.

    The train file holds the base records followed by a sample of exactly ``percent`` of the replay dataset's, using
    the union of their columns. The val and test files keep their own columns. All records are tagged in ``dataset``.
    Returns the ``variants`` read back from storage, their ``sizes`` before and after mixing, and the ``skipped``
    uploads with reasons.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be between 0 and 100")
    spark = csv.files.sparkSession
    fraction = Fraction(str(percent)) / 100
    required_parts = [
        f"{replay_dataset}/train",
        *[f"{base_dataset}/{split}" for split in _SPLITS],
    ]
    parts = (
        _with_path_columns(csv)
        .with_columns(part=concat_ws("/", "dataset", "split"))
        .where(col("part").isin(required_parts))
    )

    files_by_part = map_from_entries(
        collect_list(struct("part", struct("status", "n_records", "header")))
    )
    uploads = materialize(
        parts.files.groupBy("upload").agg(files_by_part.alias("found"))
    )
    statuses = uploads.withColumn("part", explode(lit(required_parts))).selectExpr(
        "upload",
        "concat(part, '.csv') AS file",
        "coalesce(try_element_at(found, part).status, 'missing') AS status",
    )
    skipped = statuses.where("status != 'ok'")
    replay_train, base_train = (
        try_element_at("found", lit(part)) for part in required_parts[:2]
    )
    sample_size = call_function(
        "div",
        replay_train.n_records.cast("decimal(20)") * fraction.numerator,
        lit(fraction.denominator),
    )
    plans = uploads.join(skipped, "upload", "left_anti").select(
        "upload",
        base_train.n_records.alias("n_before"),
        (base_train.n_records + sample_size).alias("n_after"),
        array_union(
            _add_dataset_to_header(base_train.header), replay_train.header
        ).alias("mixed_header"),
        expr(
            "aggregate(map_values(found), 0L, (total, file) -> total + file.n_records) AS n_read"
        ),
    )

    with scratch_scope(spark), Output(spark, output).publish(
        percent=percent, seed=seed
    ) as folder:
        plans = materialize(plans)
        reports = write_tables(
            folder, sizes=plans.select("upload", "n_before", "n_after"), skipped=skipped
        )
        csv_files.write_records(
            _build_variant_records(parts, plans, base_dataset, seed),
            f"{folder}/variants",
        )
    written = (
        _with_path_columns(csv_files.read_written(spark, f"{folder}/variants"))
        .records()
        .withColumn("cells", cells_of())
    )
    tag = get_cell_by_name(lit("dataset")).alias("dataset")
    return {
        "variants": written.select("upload", "split", "row_no", tag, "header", "cells"),
        **reports,
    }


def _build_variant_records(
    parts: CsvFiles, plans: DataFrame, base_dataset: str, seed: int
) -> DataFrame:
    is_train = col("split") == "train"
    is_base = col("dataset") == base_dataset
    header = when(is_train, col("mixed_header")).otherwise(
        _add_dataset_to_header(col("header"))
    )
    file_columns = [
        concat("upload", lit(f"/{base_dataset}-replay/"), "split", lit(".csv")).alias(
            "file_path"
        ),
        when(is_train, col("n_after")).otherwise(col("n_records")).alias("n_records"),
        header.alias("header"),
    ]
    records = join_skewed(
        parts.records(), plans, ["upload"], "n_read", ["part", "row_no"]
    )
    sample_order = [xxhash64(lit(seed), "upload", "row_no"), "row_no"]
    ranked = number_sorted_rows(
        records.where(~is_base), ["upload"], sample_order, "draw"
    )
    sampled = (
        ranked.withColumn("row_no", col("n_before") + col("draw"))
        .where("row_no < n_after")
        .drop("draw")
    )

    def get_cell_value(name: Column) -> Column:
        return when(name == "dataset", col("dataset")).otherwise(get_cell_by_name(name))

    rows = records.where(is_base).unionByName(sampled).withColumn("cells", cells_of())
    header_only = (
        parts.files.where(is_base)
        .join(plans, "upload")
        .select(*file_columns)
        .where("n_records = 0")
    )
    return union_by_name(
        [
            rows.withColumn("cells", transform(header, get_cell_value)).select(
                *file_columns, "row_no", "cells"
            ),
            header_only,
        ]
    )


def _with_path_columns(csv: CsvFiles) -> CsvFiles:
    names = enumerate(["upload", "dataset", "split"], 1)
    return csv.with_columns(
        **{
            name: regexp_extract("file_path", _SPLIT_FILE_PATTERN, group)
            for group, name in names
        }
    )


def _add_dataset_to_header(header: Column) -> Column:
    return array_union(header, lit(["dataset"]))
