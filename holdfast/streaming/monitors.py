"""Streaming aggregations over incoming predictions and trainer logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.answers import normalize_answer
from holdfast.operators.bitmaps import count_bits, build_bitmaps
from holdfast.operators.logs import get_final_snapshots
from holdfast.streaming.runtime import StreamJob, Mirror
from holdfast.tasks import QA, Task

_HOUR_KEY = ("hour_start", "run")
_HOURLY_COUNTS_SCHEMA = (
    "run string, hour_start timestamp, n_rows bigint, n_unusable bigint"
)
_MICROS_PER_HOUR = 3_600_000_000
_SNAPSHOT_SCHEMA = (
    "run string, train_step bigint, loss double, mean_token_accuracy double, entropy double, "
    "eval_step bigint, eval_loss double, eval_mean_token_accuracy double, eval_entropy double"
)


class HourlyProgress(StreamJob):
    """Maintains prediction counts per run and UTC hour in :attr:`hours`, including how many match no class label.

    Duplicates can arrive arbitrarily late, so deduplication must track every id. The state stores the ids
    in bitmaps, which takes a small fraction of the space and time of one entry per id.
    """

    @property
    def hours(self) -> Mirror:
        return self._mirror(
            "hours", f"{_HOURLY_COUNTS_SCHEMA}, unusable_share double", _HOUR_KEY
        )

    def follow(
        self, predictions_df: DataFrame, task: Task = QA
    ) -> list[StreamingQuery]:
        hour = expr(
            f"timestamp_micros(unix_micros(written_at) - pmod(unix_micros(written_at), {_MICROS_PER_HOUR}))"
        )
        is_usable = normalize_answer("prediction", task).isin(task.answers)
        df = predictions_df.where("written_at IS NOT NULL").withColumns(
            {"hour_start": hour, "usable": is_usable}
        )
        bitmaps_df = build_bitmaps(
            df, _HOUR_KEY, "prediction_id", n_rows="true", n_unusable="NOT usable"
        )
        return [
            self._start(
                bitmaps_df.writeStream.outputMode("update").foreachBatch(self._recount)
            )
        ]

    def _recount(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the changed bitmap words, then recompute the counts for the affected hours."""
        bitmaps = self._mirror(
            "ids", f"{_HOURLY_COUNTS_SCHEMA}, word bigint", [*_HOUR_KEY, "word"]
        )
        bitmaps.update(updates_df, batch_id)
        changed_keys_df = bitmaps.changed_since(batch_id).select(*_HOUR_KEY).distinct()
        counts_df = count_bits(
            bitmaps.read(only=changed_keys_df), _HOUR_KEY, ["n_rows", "n_unusable"]
        )
        self.hours.update(
            counts_df.selectExpr("*", "n_unusable / n_rows AS unusable_share"), batch_id
        )


class LogSnapshots(StreamJob):
    """Maintains each run's latest training and evaluation metrics in :attr:`snapshots`, with one state row per run."""

    @property
    def snapshots(self) -> Mirror:
        return self._mirror("snapshots", _SNAPSHOT_SCHEMA, ["run"])

    def follow(self, logs_df: DataFrame) -> list[StreamingQuery]:
        return [
            self._start(
                get_final_snapshots(logs_df)
                .writeStream.outputMode("update")
                .foreachBatch(self.snapshots.update)
            )
        ]
