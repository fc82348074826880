"""DuckDB SQL equivalents of the queries in :mod:`holdfast.queries.scoring`."""

from holdfast.queries import shared_sql as sql

_FILES = f"""{sql.GOLD},
numbered_gold AS (SELECT *, row_number() OVER (ORDER BY example_id) AS row_no FROM gold),
files AS (
    SELECT *, row_number() OVER (PARTITION BY batch, run ORDER BY prediction_id) AS row_no,
           (SELECT count(*) FROM gold) AS n_gold
    FROM (SELECT DISTINCT * FROM predictions)
)"""

_ALL_RUNS = "runs AS (SELECT run FROM predictions UNION SELECT run FROM train_runs)"

EXTRACT_ANSWERS = f"""
SELECT *, {sql.qa_target("prediction")} AS normalized
FROM (SELECT DISTINCT generation_id, run, example_id, {sql.extract_answer("raw_generation")} AS prediction FROM generations)
"""

RETENTION_FROM_GENERATIONS = f"""
WITH {sql.GOLD}, newest AS (
    SELECT run, example_id, arg_max(prediction, generation_id) AS prediction FROM ({EXTRACT_ANSWERS}) GROUP BY ALL
), counts AS (
    SELECT run, count(*) FILTER ({sql.is_correct("prediction")}) AS n_correct
    FROM newest LEFT JOIN gold USING (example_id) GROUP BY run
)
{sql.RETENTION_OF_COUNTS}
"""

ALIGN_PREDICTIONS = f"""
WITH {sql.GRADED}, tries AS (
    SELECT run, example_id, count(DISTINCT prediction_id) AS n FROM predictions GROUP BY ALL
)
SELECT run, example_id, if(n IS NULL, 'missing', 'paired') AS status, prediction, final_decision,
       coalesce(n, 0) AS n_answers, correct
FROM graded LEFT JOIN tries USING (run, example_id)
UNION ALL
SELECT run, example_id, 'extra', prediction, NULL, n, false
FROM newest JOIN tries USING (run, example_id) WHERE example_id NOT IN (SELECT example_id FROM gold)
"""

RETENTION_RATIO = f"""
WITH {sql.GRADED}, counts AS (SELECT run, count(*) FILTER (correct) AS n_correct FROM graded GROUP BY run)
{sql.RETENTION_OF_COUNTS}
"""

RUN_ACCURACY = f"SELECT run, n_gold, n_correct, accuracy FROM ({RETENTION_RATIO})"

SCORE_RESULT_FOLDERS = f"""
WITH {_FILES}, scores AS (
    SELECT batch, run, count(*) AS n_rows, n_gold,
           if(n_rows = n_gold, count(*) FILTER ({sql.is_correct("prediction")}), NULL) AS n_correct,
           n_correct / n_gold AS accuracy
    FROM files LEFT JOIN numbered_gold USING (row_no) GROUP BY batch, run, n_gold
)
SELECT own.*, parent_run, own.accuracy / nullif(parent.accuracy, 0) AS retention
FROM scores own LEFT JOIN run_families ON family = split_part(own.run, '-', 1)
LEFT JOIN scores parent ON parent.run = parent_run AND parent.batch = own.batch
"""

RESULT_FILE_AUDIT = f"""
WITH {_FILES}
SELECT batch, run, count(*) AS n_rows, n_gold - count(DISTINCT gold.example_id) AS n_missing,
       count(*) FILTER (gold.example_id IS NULL) AS n_extra,
       count(gold.example_id) - count(DISTINCT gold.example_id) AS n_repeated,
       count(*) FILTER ((files.example_id = numbered_gold.example_id) IS NOT TRUE) AS n_misplaced,
       n_missing = 0 AND n_misplaced = 0 AS aligned
FROM files LEFT JOIN numbered_gold USING (row_no) LEFT JOIN gold ON gold.example_id = files.example_id
GROUP BY batch, run, n_gold
"""

PREDICTION_DISTRIBUTION = f"""
SELECT batch, run, prediction, count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY batch, run) AS share,
       row_number() OVER (PARTITION BY batch, run ORDER BY n_rows DESC, prediction) AS place
FROM (SELECT DISTINCT prediction_id, batch, run, {sql.qa_target("prediction")} AS prediction FROM predictions)
GROUP BY batch, run, prediction
"""

UPSERT_RESULT_BATCHES = """
SELECT run, example_id, prediction_id, batch, prediction, written_at FROM predictions WHERE example_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run, example_id ORDER BY prediction_id DESC) = 1
"""

RUN_LINEAGE = f"""
WITH {_ALL_RUNS}
SELECT run, split_part(run, '-', 1) AS family, parent_run,
       CASE WHEN listed.family IS NULL THEN 'unknown_family'
            WHEN parent_run IS NULL THEN 'root' ELSE 'derived' END AS status,
       coalesce(parent_run IN (SELECT run FROM predictions), false) AS parent_scored
FROM runs LEFT JOIN run_families listed ON listed.family = split_part(run, '-', 1)
"""

LINEAGE_CHAIN = f"""
WITH RECURSIVE {_ALL_RUNS}, {sql.LINEAGE_WALK}
SELECT run, chain, (len(chain) - 1)::INT AS depth, name AS origin,
       CASE WHEN family IS NULL THEN 'unknown_family' WHEN parent_run IS NULL THEN 'root' ELSE 'cycle' END AS ending
FROM walk LEFT JOIN run_families ON family = split_part(name, '-', 1)
QUALIFY len(chain) = max(len(chain)) OVER (PARTITION BY run)
"""

EXPERIMENT_LEADERBOARD = f"""
WITH label_counts AS (
    SELECT count(*) AS n FROM qa_examples
    WHERE split = 'test' AND final_decision IS NOT NULL GROUP BY lower(final_decision)
)
SELECT run, rank() OVER (ORDER BY accuracy DESC) AS place, accuracy,
       (SELECT coalesce(max(n), 0) FROM label_counts) / n_gold AS majority_accuracy, global_steps,
       trained.loss AS final_loss, evaluated.eval_loss AS final_eval_loss
FROM ({RUN_ACCURACY}) LEFT JOIN train_runs USING (run)
LEFT JOIN {sql.last_rows("trainer_logs", "loss")} trained USING (run)
LEFT JOIN {sql.last_rows("trainer_logs", "eval_loss")} evaluated USING (run)
"""
