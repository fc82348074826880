"""Data quality checks for incomplete or duplicated trainer logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from holdfast.operators.ordering import max_before
from holdfast.operators.skew import join_skewed
from holdfast.sources.storage import materialize
from holdfast.sources.tables import LOG_FIELDS

# The join with run settings is salted by step range, up to a maximum number of salts:
# a short run needs no replication, and a very long one is spread over many tasks.
_STEPS_PER_SALT = 1 << 16
_MAX_SALTS = 4096


def find_duplicate_logs(logs: DataFrame) -> DataFrame:
    """Find runs whose set of log entries is identical to another run's.

    Equal sets have the same minimum and maximum entry hash, which rules out almost all runs without
    shuffling their rows. The remaining candidates are grouped by the sum of their distinct entries'
    SHA-256 digests, which avoids pairwise comparisons.
    """
    fields_sql = ", ".join(LOG_FIELDS)
    fingerprint = expr(
        f"struct(min(xxhash64({fields_sql})), max(xxhash64({fields_sql}))) AS mark"
    )
    hash_bounds = logs.groupBy("run").agg(fingerprint, count("*").alias("n_rows"))
    candidates = materialize(
        _filter_shared_fingerprints(materialize(hash_bounds)).select("run", "n_rows")
    )

    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    entry_json = (
        "to_json(struct("
        + ", ".join(f"{field} + 0 AS {field}" for field in LOG_FIELDS)
        + "))"
    )
    candidate_logs = join_skewed(
        logs, candidates, ["run"], "n_rows", ["log_id"], "left_semi"
    )
    # Wrapping each pair in a struct forces a new shuffle instead of reusing the join's partitioning by run.
    pairs = candidate_logs.selectExpr(
        f"struct(run, sha2({entry_json}, 256) AS digest) AS pair"
    )
    digests = pairs.distinct().select("pair.*")
    sums = [
        f"sum(CAST(conv(substr(digest, {start}, 16), 16, 10) AS decimal(28, 0)))"
        for start in (1, 17, 33, 49)
    ]
    checksums = digests.groupBy("run").agg(
        count("*").alias("n_entries"), expr(f"array({', '.join(sums)}) AS mark")
    )
    return _filter_shared_fingerprints(materialize(checksums)).select(
        "run", "first_run", "n_runs", "n_entries"
    )


def audit_log_continuity(logs: DataFrame, train_runs: DataFrame) -> DataFrame:
    """Count redelivered rows, checkpoint restarts and missing logging steps per run."""
    rows = logs.selectExpr("run", "log_id", "if(loss IS NULL, NULL, step) AS step")
    deduplicated = rows.groupBy("run", "log_id", "step").agg(
        count("*").alias("n_copies")
    )
    train_entry = expr("if(step IS NULL, NULL, struct(log_id, step))")
    runs = (
        max_before(deduplicated, ["run"], ["log_id"], train_entry, "previous")
        .groupBy("run")
        .agg(
            count("*").alias("n_rows"),
            expr("sum(n_copies - 1) AS n_redelivered"),
            F.max("step").alias("last_step"),
            expr("count_if(step <= previous.step) AS n_restarts"),
        )
    )
    intervals = train_runs.where("logging_steps > 0").select("run", "logging_steps")
    step_counts = _count_scheduled_steps(
        rows.where("step > 0").select("run", "step"), intervals
    )
    missing_steps = "if(last_step < 0, 0, last_step) DIV logging_steps - coalesce(n_logged, 0) AS n_lost_steps"
    return (
        runs.join(intervals, "run", "left")
        .join(step_counts, "run", "left")
        .selectExpr(*runs.columns, missing_steps)
    )


def _filter_shared_fingerprints(runs: DataFrame) -> DataFrame:
    groups = runs.groupBy("mark").agg(
        F.min("run").alias("first_run"), count("*").alias("n_runs")
    )
    return runs.join(groups.where("n_runs > 1"), "mark")


def _count_scheduled_steps(steps: DataFrame, intervals: DataFrame) -> DataFrame:
    """Count each run's distinct steps that are multiples of its logging interval."""
    salted = steps.selectExpr(
        "*", f"pmod(step DIV {_STEPS_PER_SALT}, {_MAX_SALTS}) AS salt"
    ).distinct()
    replicated = salted.select("run", "salt").distinct().join(intervals, "run")
    scheduled = salted.join(replicated.hint("shuffle_hash"), ["run", "salt"]).where(
        "try_mod(step, logging_steps) = 0"
    )
    return scheduled.groupBy("run").agg(count("*").alias("n_logged"))
