"""Streaming scoreboard that updates as new and corrected predictions arrive.

A newer prediction can overwrite an earlier correct one, so running counts are not enough. The state
stores the latest grade for every example, in fixed-size blocks of consecutive gold examples. A micro-batch
updates only the blocks it has predictions for, and the scoreboard is aggregated from one row per block.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, try_divide
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from holdfast.errors import InputError
from holdfast.functions.answers import normalize_answer, is_correct
from holdfast.functions.numbers import row_count
from holdfast.operators.ordering import number_rows
from holdfast.operators.scoring import with_retention
from holdfast.sources.outputs import Output, fingerprint
from holdfast.streaming.runtime import StreamJob
from holdfast.tasks import QA, Task

MAX_BROADCAST_GOLD_BYTES = 64 << 20

_BLOCK_SIZE = 4096
_SLOT = np.dtype([("answered", "?"), ("correct", "?"), ("prediction_id", "<i8")])
_VERDICT = ("slot", "prediction_id", "correct")
_BUNDLE_SCHEMA = "run string, block bigint, slot array<int>, prediction_id array<bigint>, correct array<boolean>"
_BLOCK_SCHEMA = "run string, block bigint, n_answered bigint, n_correct bigint"
_BOARD_SCHEMA = "run string, n_answered bigint, n_correct bigint, accuracy double, parent_run string, retention double"


class Scoreboard(StreamJob):
    """Streaming job that publishes each run's progress, accuracy and retention after every micro-batch."""

    @property
    def _board(self) -> Output:
        return Output(self._spark, f"{self._path}/board")

    def follow(
        self,
        predictions: DataFrame,
        gold: DataFrame,
        families: DataFrame,
        task: Task = QA,
    ) -> list[StreamingQuery]:
        gold = self._pin(gold)
        block_updates = _grade_predictions(predictions, gold, task).mapInArrow(
            _combine_by_block, _BUNDLE_SCHEMA
        )
        block_totals = block_updates.groupBy("run", "block").applyInPandasWithState(
            _update_block,
            _BLOCK_SCHEMA,
            "slots binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            blocks = self._mirror("blocks", _BLOCK_SCHEMA, ["run", "block"])
            blocks.update(batch_df, batch_id)
            run_totals = (
                blocks.read()
                .groupBy("run")
                .agg(*[F.sum(name).alias(name) for name in ("n_answered", "n_correct")])
            )
            scores = run_totals.withColumn(
                "accuracy", try_divide("n_correct", row_count(gold))
            )
            with self._board.publish(batch_id=batch_id) as output_dir:
                with_retention(scores, families).write.parquet(output_dir)

        return [
            self._start(
                block_totals.writeStream.outputMode("update").foreachBatch(
                    publish_batch
                )
            )
        ]

    def read(self) -> DataFrame:
        latest_paths = [path for path, _ in islice(self._board.versions(), 1)]
        return self._spark.read.schema(_BOARD_SCHEMA).parquet(*latest_paths)

    def _pin(self, gold: DataFrame) -> DataFrame:
        """Snapshot the gold set with row numbers. They index the state, so they must stay fixed for this scoreboard."""
        snapshot = Output(self._spark, f"{self._path}/gold")
        gold_fingerprint = fingerprint(gold)
        indexed_gold = number_rows(gold, [], ["example_id"])
        if not any(snapshot.versions()):
            with snapshot.publish(content=gold_fingerprint) as output_dir:
                indexed_gold.write.parquet(output_dir)
        elif not snapshot.finished(content=gold_fingerprint):
            raise InputError(
                f"the scoreboard in {self._path} was started with another gold set"
            )
        return self._spark.read.schema(indexed_gold.schema).parquet(snapshot.current())


def _grade_predictions(
    predictions: DataFrame, gold: DataFrame, task: Task
) -> DataFrame:
    """Join predictions to the gold set and return each one's block, slot and correctness.

    Spark does not split a skewed join in a stateful stream, so when the gold set is too large to broadcast,
    predictions are deduplicated by run and example within each Arrow batch before the join.
    """
    answers = predictions.select(
        "run",
        "example_id",
        "prediction_id",
        normalize_answer("prediction", task).alias("answer"),
    )
    (gold_bytes,) = gold.selectExpr(
        "32 * count(*) + coalesce(sum(octet_length(label)), 0)"
    ).first()
    if gold_bytes <= MAX_BROADCAST_GOLD_BYTES:
        gold = broadcast(gold)
    else:
        answers = answers.mapInArrow(_deduplicate_batches, answers.schema)
    # Unmatched predictions only register that their run exists. Salt them across many stateless
    # negative block IDs so that a large number of them does not cause skew.
    return answers.join(gold, "example_id", "left").select(
        "run",
        expr(
            f"coalesce(row_no DIV {_BLOCK_SIZE}, -1 - pmod(shiftright(prediction_id, 18), 1024)) AS block"
        ),
        expr(f"int(coalesce(row_no % {_BLOCK_SIZE}, 0)) AS slot"),
        "prediction_id",
        is_correct(col("answer"), "label").alias("correct"),
    )


def _get_latest_per_key(batch: pa.RecordBatch, n_keys: int) -> pa.Table:
    """Return the batch's row with the highest ``prediction_id`` per key (the first ``n_keys`` columns)."""
    columns = batch.column_names
    grouped = (
        pa.table(batch)
        .sort_by("prediction_id")
        .group_by(columns[:n_keys], use_threads=False)
    )
    return grouped.aggregate(
        [(name, "last") for name in columns[n_keys:]]
    ).rename_columns(columns)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _get_latest_per_key(batch, n_keys=2).to_batches()


def _combine_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch before the shuffle into one row per run and block, keeping the latest grade per slot."""
    for batch in batches:
        grouped = _get_latest_per_key(batch, n_keys=3).group_by(
            ["run", "block"], use_threads=False
        )
        block_updates = grouped.aggregate([(name, "list") for name in _VERDICT])
        yield from block_updates.rename_columns(batch.column_names).to_batches()


def _update_block(
    key: tuple[str, int], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    run, block = key
    slots = (
        np.frombuffer(state.get[0], _SLOT).copy()
        if state.exists
        else np.zeros(_BLOCK_SIZE, _SLOT)
    )
    for batch in batches:
        if block >= 0:
            _upsert_slots(
                slots, *(np.concatenate(batch[name].to_numpy()) for name in _VERDICT)
            )
    if block >= 0:
        state.update((slots.tobytes(),))
    totals = {
        "n_answered": slots["answered"].sum(),
        "n_correct": slots["correct"].sum(),
    }
    yield pd.DataFrame({"run": [run], "block": block, **totals})


def _upsert_slots(
    slots: np.ndarray,
    slot_idx: np.ndarray,
    prediction_id: np.ndarray,
    correct: np.ndarray,
) -> None:
    latest_ids = np.where(
        slots["answered"], slots["prediction_id"], np.iinfo(np.int64).min
    )
    np.maximum.at(latest_ids, slot_idx, prediction_id)
    is_latest = prediction_id == latest_ids[slot_idx]
    slots["answered"][slot_idx] = True
    slots["correct"][slot_idx[is_latest]] = correct[is_latest]
    slots["prediction_id"][slot_idx[is_latest]] = prediction_id[is_latest]
