"""DuckDB SQL equivalents of the queries in :mod:`holdfast.queries.inference`."""

from holdfast.queries import shared_sql as sql

GENERATED = f"""{sql.GOLD},
prompts AS (SELECT gold.*, {sql.QA_PROMPT} AS prompt FROM gold JOIN prompt_templates ON task = 'qa'),
sums AS (
    SELECT run, example_id,
           coalesce(sum(weight_a), 0) AS a, coalesce(sum(weight_b), 0) AS b, coalesce(sum(weight_c), 0) AS c
    FROM (SELECT * FROM (SELECT example_id, unnest({sql.words("prompt")}) AS token FROM prompts),
                        (SELECT DISTINCT run FROM model_tokens))
    LEFT JOIN model_tokens USING (run, token) GROUP BY ALL
),
continued AS (
    SELECT *, CASE WHEN a >= b AND a >= c THEN 'A' WHEN b >= c THEN 'B' ELSE 'C' END AS letter,
           prompt || ' ' || letter AS raw_generation
    FROM prompts JOIN sums USING (example_id)
),
answered AS (SELECT *, {sql.extract_answer("raw_generation")} AS prediction FROM continued)"""

GENERATE_PREDICTIONS = f"""
WITH {GENERATED}
SELECT example_id, split, question, context, final_decision, topic, prompt, prediction, raw_generation
FROM answered WHERE run = 'qa'
"""

GENERATE_RUNS = (
    f"WITH {GENERATED} SELECT run, example_id, letter, prediction FROM answered"
)

RESUME_GENERATION = f"""
WITH {GENERATED}, kept AS (
    SELECT run, example_id, arg_max(raw_generation, generation_id) AS kept_text
    FROM generations WHERE raw_generation IS NOT NULL GROUP BY ALL
)
SELECT run, example_id, if(kept_text IS NULL, 'generated', 'kept') AS origin,
       if(kept_text IS NULL, prediction, {sql.extract_answer("kept_text")}) AS prediction,
       coalesce(kept_text, raw_generation) AS raw_generation
FROM answered LEFT JOIN kept USING (run, example_id)
"""

EVALUATE_CHECKPOINTS = f"""
WITH {GENERATED}, counts AS (
    SELECT run, count(*) FILTER ({sql.is_correct("prediction")}) AS n_correct FROM answered GROUP BY run
)
{sql.RETENTION_OF_COUNTS}
"""
