"""Summaries of trainer logs.

Logs are sparse: a *training* row has a step and a ``loss``, and an *evaluation* row has a step and an
``eval_loss``. When a resumed run logs a step again, the row with the highest ``log_id`` takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, expr, max_by, struct, when

from holdfast.functions.numbers import is_finite
from holdfast.operators.bitmaps import count_distinct
from holdfast.operators.ordering import max_before
from holdfast.sources.storage import materialize
from holdfast.sources.tables import LOG_FIELDS, RUN_SETTINGS

# Metrics in a report's training and evaluation snapshots. A non-null first metric identifies the row type.
TRAIN_SNAPSHOT = ("loss", "mean_token_accuracy", "entropy")
EVAL_SNAPSHOT = ("eval_loss", "eval_mean_token_accuracy", "eval_entropy")
REPORT_DECIMALS = 4


def get_final_snapshots(logs: DataFrame, tiebreak_col: str = "log_id") -> DataFrame:
    """Return each run's last training and evaluation metrics, ordered by step and then ``tiebreak_col``."""

    def get_last_snapshot(metrics: tuple[str, ...]) -> Column:
        snapshot = f"struct(step, {tiebreak_col}, {', '.join(metrics)})"
        return expr(
            f"max(if(step IS NOT NULL AND {metrics[0]} IS NOT NULL, {snapshot}, NULL))"
        )

    snapshots = logs.groupBy("run").agg(
        get_last_snapshot(TRAIN_SNAPSHOT).alias("train"),
        get_last_snapshot(EVAL_SNAPSHOT).alias("eval"),
    )
    return snapshots.selectExpr(
        "run",
        "train.step AS train_step",
        *[f"train.{metric}" for metric in TRAIN_SNAPSHOT],
        "eval.step AS eval_step",
        *[f"eval.{metric}" for metric in EVAL_SNAPSHOT],
    )


def build_run_report(settings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join run settings with rounded metrics from :func:`get_final_snapshots`; either side may be missing."""
    rounded = {
        metric: F.round(metric, REPORT_DECIMALS)
        for metric in (*TRAIN_SNAPSHOT, *EVAL_SNAPSHOT)
    }
    return (
        settings.select("run", *RUN_SETTINGS)
        .join(snapshots, "run", "full")
        .withColumns(rounded)
    )


def count_logged_fields(logs: DataFrame) -> DataFrame:
    """Count distinct log rows with a non-null value per run and field, omitting zero counts."""
    counts = count_distinct(
        logs,
        ["run"],
        "log_id",
        **{field: f"{field} IS NOT NULL" for field in LOG_FIELDS},
    )
    return counts.unpivot("run", None, "field", "n_values").where("n_values > 0")


def train_eval_gap(logs: DataFrame) -> DataFrame:
    """Compare each evaluation loss with the latest training loss at or before its step (an as-of join).

    ``overfitting`` flags evaluations whose loss rose since the previous one while training loss fell.
    """
    loss_cols = ("loss", "eval_loss")
    latest = [
        expr(f"max_by({loss}, log_id) FILTER (WHERE {loss} IS NOT NULL) AS {loss}")
        for loss in loss_cols
    ]
    steps = logs.where("step IS NOT NULL").groupBy("run", "step").agg(*latest)
    steps = materialize(
        steps.withColumns(
            {loss: when(is_finite(loss), col(loss)) for loss in loss_cols}
        )
    )

    train_entry = "if(loss IS NULL, NULL, struct(step, loss))"
    evaluations = (
        max_before(steps, ["run"], ["step"], expr(train_entry), "earlier")
        .where("eval_loss IS NOT NULL")
        .selectExpr(
            "run",
            "step AS eval_step",
            "eval_loss",
            f"coalesce({train_entry}, earlier) AS train",
        )
        .selectExpr(
            "run", "eval_step", "eval_loss", "train.step AS train_step", "train.loss"
        )
    )
    eval_entry = struct("eval_step", "eval_loss", "loss")
    return max_before(
        materialize(evaluations), ["run"], ["eval_step"], eval_entry, "previous"
    ).selectExpr(
        *evaluations.columns,
        "eval_loss - loss AS gap",
        "coalesce(eval_loss > previous.eval_loss AND loss < previous.loss, false) AS overfitting",
    )


def find_best_eval_step(logs: DataFrame) -> DataFrame:
    """Find each run's step with the lowest evaluation loss, and how much its last evaluation loss exceeds that."""
    summary = (
        _get_latest_finite_losses(logs, "eval_loss")
        .groupBy("run")
        .agg(
            count("*").alias("n_evals"),
            expr("min_by(step, struct(eval_loss, step)) AS best_step"),
            F.min("eval_loss").alias("best_eval_loss"),
            F.max("step").alias("last_step"),
            max_by("eval_loss", "step").alias("last_eval_loss"),
        )
    )
    return summary.selectExpr("*", "last_eval_loss - best_eval_loss AS excess_loss")


def epoch_summary(logs: DataFrame) -> DataFrame:
    """Aggregate training loss and token counts per run and epoch; epoch 1 ends with the row logged at 1.0."""
    rows = (
        _get_latest_finite_losses(logs, "loss", "epoch", "num_tokens")
        .where(is_finite("epoch"))
        .where("epoch > 0")
    )
    epochs = rows.groupBy("run", ceil("epoch").alias("epoch_no")).agg(
        count("*").alias("n_rows"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        avg("loss").alias("mean_loss"),
        F.min("loss").alias("min_loss"),
        F.max(when(is_finite("num_tokens"), col("num_tokens"))).alias("tokens_seen"),
    )
    lagged = max_before(
        materialize(epochs),
        ["run"],
        ["epoch_no"],
        struct("epoch_no", "tokens_seen"),
        "previous",
    )
    tokens_added = expr("tokens_seen - if(previous IS NULL, 0, previous.tokens_seen)")
    return lagged.withColumn("tokens_added", tokens_added).drop("previous")


def fit_loss_curves(
    logs: DataFrame, min_points: int = 3, horizon: float = 2.0
) -> DataFrame:
    """Fit the power law ``loss = coefficient * step ^ exponent`` per run, by least squares in log-log space.

    ``projected_loss`` is the fitted loss after ``horizon`` times as many steps.
    """
    points = _get_latest_finite_losses(logs, "loss").where("step > 0 AND loss > 0")
    fits = points.groupBy("run").agg(
        count("*").alias("n_points"),
        F.max("step").alias("last_step"),
        expr("regr_intercept(ln(loss), ln(step)) AS intercept"),
        expr("regr_slope(ln(loss), ln(step)) AS exponent"),
    )
    return fits.where(f"n_points >= {min_points}").selectExpr(
        "run",
        "n_points",
        "last_step",
        "exp(intercept) AS coefficient",
        "exponent",
        f"exp(intercept + exponent * ln(double({horizon}) * last_step)) AS projected_loss",
    )


def _get_latest_finite_losses(
    logs: DataFrame, loss_col: str, *extra_cols: str
) -> DataFrame:
    """Return the latest row with a non-null ``loss_col`` per run and step, dropping it if the loss is not finite."""
    rows = logs.where(f"step IS NOT NULL AND {loss_col} IS NOT NULL")
    latest = rows.groupBy("run", "step").agg(
        *[max_by(name, "log_id").alias(name) for name in (loss_col, *extra_cols)]
    )
    return latest.where(is_finite(loss_col))
