"""Run the steps of an experiment from the command line: ``python -m holdfast COMMAND --help``."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from holdfast.errors import InputError
from holdfast.models.checkpoints import CallerCheckpoints, checkpoints_from_paths
from holdfast.models.saved_tokenizers import SavedTokenizers, read_tokenizer_files
from holdfast.operators.generation import GREEDY, GenerationSettings
from holdfast.operators.mixing import REPLAY_PERCENT, prepare_dataset
from holdfast.operators.sampling import DEFAULT_SEED, SPLIT_WEIGHTS
from holdfast.plans import (
    copies,
    corpus,
    datasets,
    inference,
    inventory,
    logs,
    refresh,
    scoring,
    uploads,
)
from holdfast.queries.catalog import QUERIES
from holdfast.session import build_session, create_local_df
from holdfast.sources.csv_files import read_folder
from holdfast.sources.datasets import read_dataset_as_text, read_examples
from holdfast.sources.manifest import COMPRESSED
from holdfast.sources.outputs import Output, Tables
from holdfast.sources.storage import write_table
from holdfast.sources.tables import SCHEMAS
from holdfast.tasks import QA, STRESS, TASKS, Task


def run_query(spark: SparkSession, args: Namespace) -> Tables:
    """Run a standard query on the Parquet tables of an experiment."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        with Output(spark, args.output).publish(query=args.name) as folder:
            result = write_table(result, folder)
    return {args.name: result}


def run_check(spark: SparkSession, args: Namespace) -> Tables:
    """List the CSV files below ROOT that are empty or malformed, with the first fault and its line."""
    report = uploads.build_fault_report(
        read_folder(spark, args.root, rf"\.csv({COMPRESSED})?\z"), args.strict
    )
    return {"faults": report.where("status != 'ok'")}


def run_inventory(spark: SparkSession, args: Namespace) -> Tables:
    """List the missing and empty files in the folders ROOT/UPLOAD/DATASET, or with --runs in dated result folders."""
    if args.runs is None:
        stored = inventory.inventory_dataset_folders(
            spark, args.root, args.output, strict=args.strict
        )
    else:
        stored = inventory.inventory_result_folders(
            spark, args.root, args.output, args.runs, args.strict
        )
    return {
        "lacking": stored["inventory"].where("status IN ('missing', 'empty')"),
        "set_aside": stored["set_aside"],
    }


def run_verify(spark: SparkSession, args: Namespace) -> Tables:
    """List the files in which the folder COPY differs from SOURCE: missing, cut short, grown, changed or extra."""
    files = copies.verify_copy(spark, args.source, args.copy, args.output, args.strict)[
        "files"
    ]
    return {"differing": files.where("status != 'same'")}


def run_duplicates(spark: SparkSession, args: Namespace) -> Tables:
    """List the files below ROOT that hold the same bytes as another."""
    return copies.find_duplicates(spark, args.root, args.output)


def run_import(spark: SparkSession, args: Namespace) -> Tables:
    """Import the files ROOT/UPLOAD/DATASET/SPLIT.csv, setting bad ones aside."""
    return datasets.import_folder(spark, args.root, args.output, args.tasks)


def run_split(spark: SparkSession, args: Namespace) -> Tables:
    """Cut CSV datasets into splits of exact size."""
    tables = {name: read_examples(spark, path) for name, path in args.dataset}
    weights = {name: float(weight) for name, weight in args.weights}
    return datasets.split_datasets(tables, args.output, weights, args.seed)


def run_tag(spark: SparkSession, args: Namespace) -> Tables:
    """Stamp the datasets ROOT/NAME/SPLIT.csv with their names."""
    tables = {name: read_dataset_as_text(spark, args.root, name) for name in args.name}
    return datasets.tag_and_rewrite(tables, args.output)


def run_mix(spark: SparkSession, args: Namespace) -> Tables:
    """Publish variants of one dataset in ROOT that replay shares of an earlier one."""
    tasks = _get_task(args, args.base), _get_task(args, args.earlier)
    base, earlier = (
        prepare_dataset(read_dataset_as_text(spark, args.root, task.name), task)
        for task in tasks
    )
    return datasets.sweep_replay_shares(
        base, earlier, args.output, args.base, args.percent, args.seed
    )


def run_corpus(spark: SparkSession, args: Namespace) -> Tables:
    """Render the train and validation texts of training folders in ROOT."""
    return corpus.build_corpus_from_files(
        spark, args.root, args.folder, args.output, args.tasks, args.strict
    )


def run_tokenize(spark: SparkSession, args: Namespace) -> Tables:
    """Turn training folders in ROOT into token ids, each under the tokenizer of the checkpoint that it starts from."""
    tokenizers = SavedTokenizers(
        read_tokenizer_files(spark, dict(args.checkpoints)), args.control_strings
    )
    mixed = corpus.read_training_folders(spark, args.root, args.folder, args.tasks)
    families = create_local_df(spark, args.parents, SCHEMAS["run_families"])
    return corpus.prepare_finetune_inputs(
        mixed,
        families,
        tokenizers,
        args.output,
        args.tasks,
        max_length=args.max_length,
        strict=args.strict,
    )


def run_evaluate(spark: SparkSession, args: Namespace) -> Tables:
    """Answer a CSV test set with several checkpoints into the dated folder ROOT/BATCH, and score them."""
    examples, (checkpoints, settings) = read_examples(spark, args.test_csv), _models(
        spark, args
    )
    families = create_local_df(spark, args.parents, SCHEMAS["run_families"])
    task = _get_task(args, args.task)
    return inference.evaluate_checkpoints(
        examples, checkpoints, families, args.root, args.batch, settings, task
    )


def run_refresh(spark: SparkSession, args: Namespace) -> Tables:
    """Update the stored answers to a CSV test set where a checkpoint, a prompt or a setting has changed."""
    examples, (checkpoints, settings) = read_examples(spark, args.test_csv), _models(
        spark, args
    )
    stored = refresh.refresh_results(
        examples, checkpoints, args.output, settings, _get_task(args, args.task)
    )
    return {
        "origins": stored["results"].groupBy("run", "origin").count(),
        "failed": stored["failed"],
    }


def run_score(spark: SparkSession, args: Namespace) -> Tables:
    """Score the result files in ROOT against a gold CSV, by row position."""
    families = create_local_df(spark, args.parents, SCHEMAS["run_families"])
    task = _get_task(args, args.task)
    return scoring.score_result_folder(
        spark, args.gold_csv, args.root, families, args.output, args.batch, task
    )


def run_report(spark: SparkSession, args: Namespace) -> Tables:
    """Write tidy logs and a report from the trainer states in the run folders of ROOT."""
    return logs.report_run_folders(spark, args.root, args.output)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "holdfast",
        description="Measure how much of one task a model keeps after another.",
    )
    parser.add_argument(
        "--tasks",
        type=_read_tasks,
        default=TASKS,
        help="a JSON list of task descriptions",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[SparkSession, Namespace], Tables], *paths: str
    ) -> ArgumentParser:
        sub = commands.add_parser(
            action.__name__.removeprefix("run_"),
            help=action.__doc__,
            description=action.__doc__,
        )
        sub.set_defaults(action=action)
        for path in paths:
            sub.add_argument(path, metavar=path.upper())
        return sub

    query = command(run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("data_dir", metavar="DATA_DIR")
    query.add_argument("--output", help="where to publish the result as Parquet")

    command(run_check, "root").add_argument(
        "--strict", action="store_true", help="fail on any fault"
    )
    command(run_import, "root", "output")

    stock = command(run_inventory, "root", "output")
    stock.add_argument(
        "--runs",
        nargs="*",
        metavar="RUN",
        help="the runs that every dated folder should hold",
    )
    stock.add_argument(
        "--strict", action="store_true", help="fail on a missing or empty file"
    )

    verify = command(run_verify, "source", "copy", "output")
    verify.add_argument(
        "--strict",
        action="store_true",
        help="fail unless every file of SOURCE is the same in COPY",
    )
    command(run_duplicates, "root", "output")

    split = command(run_split, "output")
    split.add_argument("dataset", type=_pair, nargs="+", metavar="NAME=CSV")
    split.add_argument(
        "--weights",
        type=_pair,
        nargs="+",
        default=SPLIT_WEIGHTS.items(),
        metavar="SPLIT=WEIGHT",
    )

    command(run_tag, "root", "output").add_argument("name", nargs="+", metavar="NAME")

    mix = command(run_mix, "root", "output")
    mix.add_argument("--base", default=STRESS.name)
    mix.add_argument("--earlier", default=QA.name)
    mix.add_argument("--percent", type=float, nargs="+", default=[REPLAY_PERCENT])

    render = command(run_corpus, "root", "output")
    render.add_argument("folder", nargs="+", metavar="FOLDER")
    render.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unknown tag instead of skipping its folder",
    )

    encode = command(run_tokenize, "root", "output")
    encode.add_argument("folder", nargs="+", metavar="FOLDER")
    encode.add_argument(
        "--checkpoints", required=True, type=_pair, nargs="+", metavar="RUN=PATH"
    )
    encode.add_argument(
        "--parents", required=True, type=_pair, nargs="+", metavar="FAMILY=RUN"
    )
    encode.add_argument(
        "--max-length", type=int, help="the most ids of a text; by default all"
    )
    encode.add_argument(
        "--control-strings",
        action="store_true",
        help="read text that spells a special token as one",
    )
    encode.add_argument(
        "--strict", action="store_true", help="fail on a folder that is not ready"
    )

    evaluate = command(run_evaluate, "test_csv", "root", "batch")
    update = command(run_refresh, "test_csv", "output")
    for sub in (evaluate, update):
        sub.add_argument(
            "--loader",
            required=True,
            metavar="MODULE:FUNCTION",
            help="returns the model for a PATH",
        )
        sub.add_argument(
            "--checkpoints", required=True, type=_pair, nargs="+", metavar="RUN=PATH"
        )
        sub.add_argument("--max-new-tokens", type=int, default=GREEDY.max_new_tokens)
        sub.add_argument("--temperature", type=float, default=GREEDY.temperature)
        sub.add_argument("--top-p", type=float, default=GREEDY.top_p)
        sub.add_argument("--do-sample", action="store_true")

    score = command(run_score, "gold_csv", "root", "output")
    score.add_argument("--batch", help="one dated folder; by default all")

    command(run_report, "root", "output")

    for sub in (split, mix, evaluate, update):
        sub.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for sub in (evaluate, update, score):
        sub.add_argument("--task", default=QA.name)
    for sub in (evaluate, score):
        sub.add_argument(
            "--parents", type=_pair, nargs="+", default=[], metavar="FAMILY=RUN"
        )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command and show the first rows of each table that it gives."""
    parser = build_parser()
    args = parser.parse_args(arguments)
    try:
        tables = args.action(spark or build_session(), args)
    except (InputError, FileNotFoundError) as error:
        parser.exit(1, f"holdfast: {error}\n")
    for name, table in tables.items():
        print(name)
        table.show()


def _models(
    spark: SparkSession, args: Namespace
) -> tuple[CallerCheckpoints, GenerationSettings]:
    checkpoints = checkpoints_from_paths(
        spark, dict(args.checkpoints), resolve_name(args.loader)
    )
    return checkpoints, GenerationSettings(
        args.max_new_tokens, args.temperature, args.top_p, args.do_sample, args.seed
    )


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _read_tasks(path: str) -> list[Task]:
    return [
        Task(**fields) for fields in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


def _get_task(args: Namespace, name: str) -> Task:
    for task in args.tasks:
        if task.name == name:
            return task
    raise InputError(f"no task is named {name}")
