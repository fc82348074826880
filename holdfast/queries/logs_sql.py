"""DuckDB SQL equivalents of the queries in :mod:`holdfast.queries.logs`."""

from holdfast.queries.shared_sql import last_rows
from holdfast.sources.tables import LOG_FIELDS


def _latest_finite_losses_sql(loss_column: str) -> str:
    return f"""(SELECT * FROM (
        SELECT * FROM trainer_logs WHERE step IS NOT NULL AND {loss_column} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run, step ORDER BY log_id DESC) = 1
    ) WHERE isfinite({loss_column}))"""


def _report_sql(runs_table: str, logs_table: str, order_column: str) -> str:
    return f"""
    SELECT run, epochs, global_steps, train_batch_size, logging_steps, save_steps,
           t.step AS train_step, round(t.loss, 4) AS loss, round(t.mean_token_accuracy, 4) AS mean_token_accuracy,
           round(t.entropy, 4) AS entropy, e.step AS eval_step, round(e.eval_loss, 4) AS eval_loss,
           round(e.eval_mean_token_accuracy, 4) AS eval_mean_token_accuracy, round(e.eval_entropy, 4) AS eval_entropy
    FROM {runs_table} LEFT JOIN {last_rows(logs_table, "loss", order_column)} t USING (run)
    LEFT JOIN {last_rows(logs_table, "eval_loss", order_column)} e USING (run)"""


_ENTRY_FIELDS = ", ".join(
    f"try_cast(entry ->> '{name}' AS {data_type}) AS {name}"
    for name, data_type in LOG_FIELDS.items()
)

_STATES = f"""states AS (
    SELECT run, doc FROM (SELECT *, if(json_valid(state_json), state_json, NULL)::JSON AS doc FROM trainer_states)
    WHERE json_type(doc, '$.log_history') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY state_id DESC) = 1
), tidy AS (
    SELECT run, entry_no, {_ENTRY_FIELDS}
    FROM (
        SELECT run, unnest(history) AS entry, generate_subscripts(history, 1) - 1 AS entry_no
        FROM (SELECT run, doc -> '$.log_history[*]' AS history FROM states)
    )
)"""

TRAINER_LOG_TIDY = f"WITH {_STATES} SELECT * FROM tidy"

LOGGED_VALUE_KINDS = f"""
WITH {_STATES}, entries AS (
    SELECT run, unnest(history) AS entry, generate_subscripts(history, 1) - 1 AS entry_no
    FROM (SELECT run, doc -> '$.log_history[*]' AS history FROM states)
), fields AS (
    SELECT run, entry_no, unnest(json_keys(entry)) AS field, unnest(entry -> '$.*') AS value FROM entries
)
SELECT run, field,
       CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind,
       count(*) AS n_values,
       count(*) FILTER (json_type(value) = 'DOUBLE' AND NOT isfinite(try_cast(value AS DOUBLE))) AS n_non_finite,
       min(entry_no) AS first_entry
FROM fields WHERE json_type(value) != 'NULL' GROUP BY ALL
"""

REPORT_TRAINER_STATES = f"""
WITH {_STATES}, settings AS (
    SELECT run, (doc ->> 'num_train_epochs')::BIGINT AS epochs, (doc ->> 'global_step')::BIGINT AS global_steps,
           (doc ->> 'train_batch_size')::BIGINT AS train_batch_size, (doc ->> 'logging_steps')::BIGINT AS logging_steps,
           (doc ->> 'save_steps')::BIGINT AS save_steps
    FROM states
)
{_report_sql("settings", "tidy", "entry_no")}
"""

LOG_AVAILABLE_COLUMNS = " UNION ALL ".join(
    f"SELECT run, '{name}' AS field, count(DISTINCT log_id) AS n_values "
    f"FROM trainer_logs WHERE {name} IS NOT NULL GROUP BY run"
    for name in LOG_FIELDS
)

RUN_REPORT = _report_sql(
    "(SELECT * FROM train_runs FULL JOIN (SELECT DISTINCT run FROM trainer_logs) USING (run))",
    "trainer_logs",
    "log_id",
)

TRAIN_EVAL_GAP = f"""
SELECT e.run, e.step AS eval_step, e.eval_loss, t.step AS train_step, t.loss, e.eval_loss - t.loss AS gap,
       coalesce(e.eval_loss > lag(e.eval_loss) OVER steps AND t.loss < lag(t.loss) OVER steps, false) AS overfitting
FROM {_latest_finite_losses_sql("eval_loss")} e ASOF LEFT JOIN {_latest_finite_losses_sql("loss")} t ON t.run = e.run AND t.step <= e.step
WINDOW steps AS (PARTITION BY e.run ORDER BY e.step)
"""

BEST_EVAL_STEP = f"""
SELECT run, count(*) AS n_evals, first(step ORDER BY eval_loss, step) AS best_step, min(eval_loss) AS best_eval_loss,
       max(step) AS last_step, arg_max(eval_loss, step) AS last_eval_loss,
       last_eval_loss - best_eval_loss AS excess_loss
FROM {_latest_finite_losses_sql("eval_loss")} GROUP BY run
"""

EPOCH_SUMMARY = f"""
SELECT *, tokens_seen - lag(tokens_seen, 1, 0) OVER (PARTITION BY run ORDER BY epoch_no) AS tokens_added
FROM (
    SELECT run, ceil(epoch)::BIGINT AS epoch_no, count(*) AS n_rows, min(step) AS first_step, max(step) AS last_step,
           avg(loss) AS mean_loss, min(loss) AS min_loss, max(num_tokens) FILTER (isfinite(num_tokens)) AS tokens_seen
    FROM {_latest_finite_losses_sql("loss")} WHERE isfinite(epoch) AND epoch > 0 GROUP BY ALL
)
"""

FIT_LOSS_CURVES = f"""
SELECT run, count(*) AS n_points, max(step) AS last_step, exp(regr_intercept(ln(loss), ln(step))) AS coefficient,
       regr_slope(ln(loss), ln(step)) AS exponent, coefficient * pow(2 * last_step, exponent) AS projected_loss
FROM {_latest_finite_losses_sql("loss")} WHERE step > 0 AND loss > 0 GROUP BY run HAVING n_points >= 3
"""

DUPLICATE_RUN_LOGS = f"""
WITH entries AS (SELECT DISTINCT run, struct_pack({", ".join(LOG_FIELDS)}) AS entry FROM trainer_logs),
logs AS (SELECT run, list(entry ORDER BY entry) AS log FROM entries GROUP BY run)
SELECT run, min(run) OVER twins AS first_run, count(*) OVER twins AS n_runs, len(log) AS n_entries
FROM logs WINDOW twins AS (PARTITION BY log) QUALIFY n_runs > 1
"""

LOG_CONTINUITY_AUDIT = """
WITH trained AS (
    SELECT run, step, lag(step) OVER (PARTITION BY run ORDER BY log_id) AS previous_step
    FROM (SELECT DISTINCT run, log_id, step FROM trainer_logs WHERE step IS NOT NULL AND loss IS NOT NULL)
), progress AS (
    SELECT run, max(step) AS last_step, count(*) FILTER (step <= previous_step) AS n_restarts,
           greatest(last_step, 0) // every - count(DISTINCT step) FILTER (step > 0 AND step % every = 0) AS n_lost_steps
    FROM trained LEFT JOIN (SELECT run, logging_steps AS every FROM train_runs WHERE logging_steps > 0) USING (run)
    GROUP BY run, every
), delivered AS (
    SELECT run, count(DISTINCT log_id) AS n_rows, count(*) - n_rows AS n_redelivered FROM trainer_logs GROUP BY run
)
SELECT run, n_rows, n_redelivered, last_step, coalesce(n_restarts, 0) AS n_restarts, n_lost_steps
FROM delivered LEFT JOIN progress USING (run)
"""
