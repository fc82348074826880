"""DuckDB reference implementations of :mod:`holdfast.queries.corpus`."""

from holdfast.queries import shared_sql as sql

MIXED = f"""mixed AS (
    SELECT *, CASE task WHEN 'qa' THEN {sql.QA_TEXT} WHEN 'stress' THEN {sql.STRESS_TEXT} END AS rendered,
           row_number() OVER (PARTITION BY folder, split ORDER BY row_id) - 1 AS row_no
    FROM (SELECT *, {sql.normalize_text("dataset")} AS task FROM mixed_examples) LEFT JOIN prompt_templates USING (task)
)"""

_REJECTED_FOLDERS = (
    "SELECT folder FROM mixed WHERE split IN ('train', 'val') AND rendered IS NULL"
)

REQUIRED_VALUE_AUDIT = f"""
WITH {MIXED}, cells AS (
    SELECT folder, split, task,
           unnest(if(task = 'qa', ['question', 'context', 'final_decision'], ['subreddit', 'text', 'label'])) AS field,
           unnest(if(task = 'qa', [question, context, final_decision], [subreddit, text, label])) AS cell
    FROM mixed WHERE task IN ('qa', 'stress')
)
SELECT folder, split, task, field, count(*) AS n_rows, count(*) FILTER (cell IS NULL) AS n_null,
       count(*) FILTER ({sql.strip("cell")} = '') AS n_blank
FROM cells GROUP BY ALL
"""

UNKNOWN_TASKS = f"""
SELECT folder, split, task, count(*) AS n_rows, min(row_id) AS first_row_id
FROM (SELECT *, coalesce({sql.normalize_text("dataset")}, '') AS task FROM mixed_examples)
WHERE task NOT IN (SELECT task FROM prompt_templates) GROUP BY ALL
"""

ROUTE_BY_TASK = f"""
WITH {MIXED}
SELECT row_id, folder, split, row_no, dataset, task, coalesce(task IN ('qa', 'stress'), false) AS routed,
       CASE task WHEN 'qa' THEN question WHEN 'stress' THEN subreddit END AS first_input,
       CASE task WHEN 'qa' THEN context WHEN 'stress' THEN text END AS second_input,
       CASE task WHEN 'qa' THEN final_decision WHEN 'stress' THEN label END AS raw_label
FROM mixed
"""

NORMALIZE_LABELS = f"""
SELECT 'qa' AS dataset, example_id, final_decision AS raw_label, {sql.qa_target()} AS target,
       target IN ('Yes', 'No', 'Maybe') AS known
FROM qa_examples
UNION ALL
SELECT 'stress', example_id, label, {sql.stress_target()} AS target, target IN ('Stress', 'No Stress') FROM stress_posts
"""

RENDER_PROMPTS = f"""
SELECT task AS dataset, example_id, split, {sql.QA_PROMPT} AS prompt
FROM qa_examples JOIN prompt_templates ON task = 'qa'
UNION ALL
SELECT task, example_id, split, {sql.STRESS_PROMPT} FROM stress_posts JOIN prompt_templates ON task = 'stress'
"""

TRAINING_TEXT = f"""
SELECT task AS dataset, example_id, split, {sql.QA_TEXT} AS text FROM qa_examples JOIN prompt_templates ON task = 'qa'
UNION ALL
SELECT task, example_id, split, {sql.STRESS_TEXT} FROM stress_posts JOIN prompt_templates ON task = 'stress'
"""

BUILD_TRAINING_CORPUS = f"""
WITH {MIXED}
SELECT folder, if(split = 'val', 'validation', split) AS split, row_no, rendered AS text
FROM mixed WHERE split IN ('train', 'val') AND folder NOT IN ({_REJECTED_FOLDERS})
"""

PREPARE_FINETUNE_INPUTS = f"""
WITH {MIXED}, folders AS (
    SELECT folder, parent_run,
           CASE WHEN folder IN ({_REJECTED_FOLDERS}) THEN 'unknown_task' WHEN parent_run IS NULL THEN 'no_parent'
                WHEN parent_run NOT IN (SELECT run FROM model_tokens) THEN 'no_checkpoint' ELSE 'ready' END AS status
    FROM (SELECT DISTINCT folder FROM mixed) LEFT JOIN run_families ON family = split_part(folder, '-', 1)
), kept AS (
    SELECT folder, split, row_id, unnest({sql.words("rendered")}[:256]) AS token
    FROM mixed WHERE split IN ('train', 'val')
), counts AS (
    SELECT folder,
           count(DISTINCT row_id) FILTER (split = 'train') AS n_train,
           count(DISTINCT row_id) FILTER (split = 'val') AS n_validation,
           count(*) FILTER (split = 'train') AS train_tokens,
           count(*) FILTER (split = 'val') AS validation_tokens,
           count(row_id) FILTER (token_id IS NULL) AS unknown_tokens
    FROM folders LEFT JOIN kept USING (folder)
    LEFT JOIN model_tokens ON run = parent_run AND model_tokens.token = kept.token
    WHERE status = 'ready' GROUP BY folder
)
SELECT * FROM folders LEFT JOIN counts USING (folder)
"""

TOKENIZE_CORPUS = f"""
WITH texts AS (
    SELECT dataset, example_id, split, {sql.words("text")} AS tokens
    FROM ({TRAINING_TEXT}) WHERE split IN ('train', 'val')
), kept AS (
    SELECT dataset, example_id, split, len(tokens) AS n_tokens, unnest(tokens[:256]) AS token,
           generate_subscripts(tokens[:256], 1) AS token_no
    FROM texts
)
SELECT dataset, example_id, split, n_tokens, list(coalesce(token_id, 0) ORDER BY token_no) AS input_ids,
       list(1) AS attention_mask
FROM kept LEFT JOIN (SELECT * FROM model_tokens WHERE run = 'base') USING (token) GROUP BY ALL
"""

PAD_TOKEN_BATCHES = f"""
WITH batched AS (
    SELECT *, (row_number() OVER (PARTITION BY dataset, split ORDER BY example_id) - 1) // 8 AS batch_no
    FROM ({TOKENIZE_CORPUS})
), padded AS (
    SELECT *, max(len(input_ids)) OVER (PARTITION BY dataset, split, batch_no) AS longest FROM batched
)
SELECT dataset, example_id, split, batch_no, list_resize(input_ids, longest, 1) AS input_ids,
       list_resize(attention_mask, longest, 0) AS attention_mask
FROM padded
"""

TRUNCATION_AUDIT = f"""
SELECT dataset, split, max_length, count(*) AS n_texts, count(*) FILTER (n > max_length) AS n_cut,
       n_cut / n_texts AS cut_share, sum(least(n, max_length))::BIGINT AS tokens_kept,
       sum(greatest(n - max_length, 0))::BIGINT AS tokens_lost
FROM (
    SELECT dataset, split, len({sql.words("text")}) AS n, unnest([64, 128, 256, 512, 1024]) AS max_length
    FROM ({TRAINING_TEXT})
) GROUP BY dataset, split, max_length
"""
