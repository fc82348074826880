"""DuckDB SQL equivalents of :mod:`holdfast.queries.steps`."""

from holdfast.queries import shared_sql as sql
from holdfast.queries.corpus_sql import MIXED
from holdfast.queries.inference_sql import GENERATED

TAG_SOURCE = "SELECT *, 'stress' AS dataset FROM stress_posts"

DATASET_SIZES = """
SELECT dataset, count(*) AS n_rows
FROM (SELECT 'qa' AS dataset FROM qa_examples UNION ALL SELECT 'stress' FROM stress_posts) GROUP BY dataset
"""

CSV_SINK = "SELECT * REPLACE (nullif(run, '') AS run, nullif(raw_generation, '') AS raw_generation) FROM generations"

TASK_KEYS = f"WITH {MIXED} SELECT row_id, dataset, task FROM mixed"

ROW_ORDINAL = f"WITH {MIXED} SELECT row_id, folder, split, row_no FROM mixed"

QA_LABELS = f"SELECT example_id, {sql.qa_target()} AS target FROM qa_examples"

STRESS_LABELS = f"SELECT example_id, {sql.stress_target()} AS target FROM stress_posts"

QA_PROMPTS = f"SELECT example_id, {sql.QA_PROMPT} AS prompt FROM qa_examples JOIN prompt_templates ON task = 'qa'"

STRESS_PROMPTS = f"""
SELECT example_id, {sql.STRESS_PROMPT} AS prompt FROM stress_posts JOIN prompt_templates ON task = 'stress'
"""

BUILD_EXAMPLES = (
    f"WITH {MIXED} SELECT row_id, folder, split, task, rendered AS text FROM mixed"
)

RESTORE_ORDER = f"{BUILD_EXAMPLES} ORDER BY folder, split, row_id"

PROJECT_TEXT = f"""
SELECT folder, if(split = 'val', 'validation', split) AS split, text
FROM ({BUILD_EXAMPLES}) WHERE split IN ('train', 'val') AND text IS NOT NULL
"""

CORPUS_EXPORT = PROJECT_TEXT

BATCH_GENERATE = (
    f"WITH {GENERATED} SELECT run, example_id, raw_generation FROM answered"
)

ATTACH_PREDICTIONS = f"""
WITH {GENERATED}
SELECT example_id, split, question, context, final_decision, topic, prompt, prediction, raw_generation
FROM answered WHERE run = 'base'
"""

NORMALIZE_PREDICTIONS = f"""
SELECT prediction_id, run, prediction, {sql.qa_target("prediction")} AS normalized FROM predictions
"""

EXACT_MATCH = f"""
WITH {sql.GRADED}
SELECT run, example_id, answer, final_decision AS label, correct FROM graded WHERE prediction_id IS NOT NULL
"""

FINAL_TRAIN_SNAPSHOT = f"""
SELECT run, step AS train_step, loss, mean_token_accuracy, entropy
FROM (SELECT DISTINCT run FROM trainer_logs) LEFT JOIN {sql.last_rows("trainer_logs", "loss")} USING (run)
"""

FINAL_EVAL_SNAPSHOT = f"""
SELECT run, step AS eval_step, eval_loss, eval_mean_token_accuracy, eval_entropy
FROM (SELECT DISTINCT run FROM trainer_logs) LEFT JOIN {sql.last_rows("trainer_logs", "eval_loss")} USING (run)
"""
