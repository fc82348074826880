"""DuckDB SQL equivalents of the :mod:`holdfast.queries.streams` results after all input has been processed."""

from holdfast.queries import inference_sql, steps_sql
from holdfast.queries import shared_sql as sql

STREAM_BUILD_CORPUS = f"""
SELECT row_id, folder, if(split = 'val', 'validation', split) AS split, task, text
FROM ({steps_sql.BUILD_EXAMPLES}) WHERE split IN ('train', 'val') AND task IN ('qa', 'stress')
"""

STREAM_GENERATE_PREDICTIONS = f"""
WITH {inference_sql.GENERATED}
SELECT example_id, run, prediction, raw_generation FROM answered WHERE run = 'stress-replay'
"""

STREAM_EXTRACT_ANSWERS = f"""
SELECT *, {sql.qa_target("prediction")} AS normalized
FROM (
    SELECT run, example_id, generation_id, generated_at, {sql.extract_answer("raw_generation")} AS prediction
    FROM generations WHERE example_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, example_id ORDER BY generation_id DESC) = 1
)
"""

STREAM_RUN_ACCURACY = f"""
WITH {sql.GRADED}, scores AS (
    SELECT run, count(prediction_id) AS n_answered, count(*) FILTER (correct) AS n_correct,
           n_correct / nullif(count(example_id), 0) AS accuracy, runs.parent_run
    FROM runs LEFT JOIN graded USING (run) GROUP BY run, runs.parent_run
)
SELECT own.*, own.accuracy / nullif(parent.accuracy, 0) AS retention
FROM scores own LEFT JOIN scores parent ON parent.run = own.parent_run
"""

STREAM_HOURLY_PROGRESS = f"""
SELECT run, to_timestamp(floor(epoch(written_at) / 3600) * 3600) AS hour_start, count(*) AS n_rows,
       count(*) FILTER ({sql.answer("prediction")} NOT IN ('yes', 'no', 'maybe')) AS n_unusable,
       n_unusable / n_rows AS unusable_share
FROM (SELECT DISTINCT * FROM predictions WHERE written_at IS NOT NULL) GROUP BY run, hour_start
"""

STREAM_LOG_SNAPSHOTS = f"""
SELECT * FROM ({steps_sql.FINAL_TRAIN_SNAPSHOT}) JOIN ({steps_sql.FINAL_EVAL_SNAPSHOT}) USING (run)
"""
