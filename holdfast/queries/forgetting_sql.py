"""DuckDB SQL equivalents of the queries in :mod:`holdfast.queries.forgetting`."""

from holdfast.queries import shared_sql as sql

_PARENT_JOIN = "graded own JOIN graded parent ON parent.run = own.parent_run AND parent.example_id = own.example_id"

ANSWER_FORM_BREAKDOWN = f"""
WITH {sql.GRADED}
SELECT run,
       CASE WHEN prediction_id IS NULL THEN 'missing' WHEN answer = '' THEN 'blank'
            WHEN {sql.normalize_text("prediction")} IN ('a', 'b', 'c') THEN 'letter'
            WHEN answer IN ('yes', 'no', 'maybe') THEN 'word'
            WHEN answer IN ('stress', 'no stress', '0', '1', '0.0', '1.0') THEN 'other_task' ELSE 'other' END AS form,
       count(*) AS n_examples, count(*) FILTER (correct) AS n_correct, count(*) / (SELECT count(*) FROM gold) AS share
FROM graded GROUP BY run, form
"""

ECHOED_MARKER_AUDIT = f"""
WITH {sql.GOLD}, newest AS (
    SELECT *, 'Answer:' || substr(coalesce(raw_generation, ''), greatest(prompt_chars, 0)::BIGINT + 1) AS continuation
    FROM generations QUALIFY row_number() OVER (PARTITION BY run, example_id ORDER BY generation_id DESC) = 1
), answers AS (
    SELECT run, final_decision, {sql.extract_answer("raw_generation")} AS whole, {sql.extract_answer("continuation")} AS own
    FROM newest JOIN gold USING (example_id)
)
SELECT run, count(*) AS n_generations, count(*) FILTER (whole <> own) AS n_changed,
       count(*) FILTER ({sql.is_correct("whole")}) AS correct_whole,
       count(*) FILTER ({sql.is_correct("own")}) AS correct_continuation
FROM answers GROUP BY run
"""

CONFUSION_MATRIX = f"""
WITH {sql.GRADED}, cells AS (
    SELECT run, if(lower(final_decision) IN ('yes', 'no', 'maybe'), lower(final_decision), 'other') AS gold_label,
           CASE WHEN answer IN ('yes', 'no', 'maybe') THEN answer
                WHEN answer = '' THEN 'unanswered' ELSE 'other' END AS predicted,
           count(*) AS n_examples
    FROM graded GROUP BY ALL
)
SELECT *, n_examples / sum(n_examples) OVER (PARTITION BY run, gold_label) AS share FROM cells
"""

CLASS_RETENTION = f"""
WITH {sql.GRADED}, counts AS (
    SELECT run, classes.parent_run, label, count(*) FILTER (lower(final_decision) = label) AS n_gold,
           count(*) FILTER (answer = label) AS n_predicted, count(*) FILTER (answer = label AND correct) AS n_correct
    FROM (SELECT *, unnest(['yes', 'no', 'maybe']) AS label FROM runs) classes LEFT JOIN graded USING (run) GROUP BY ALL
)
SELECT own.run, own.label, own.n_gold, own.n_predicted, own.n_correct,
       own.n_correct / nullif(own.n_predicted, 0) AS class_precision,
       own.n_correct / nullif(own.n_gold, 0) AS class_recall,
       2 * own.n_correct / nullif(own.n_gold + own.n_predicted, 0) AS f1,
       own.parent_run, own.n_correct / nullif(parent.n_correct, 0) AS retention
FROM counts own LEFT JOIN counts parent ON parent.run = own.parent_run AND parent.label = own.label
"""

RETENTION_BY_CONTEXT_LENGTH = f"""
WITH {sql.GRADED}, deciles AS (
    SELECT *, (10 * (row_number() OVER (ORDER BY n_chars, example_id) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM (SELECT example_id, coalesce(length(context), 0) AS n_chars FROM gold)
), scores AS (
    SELECT run, decile, max(n_chars) AS max_chars, count(*) AS n_gold, count(*) FILTER (correct) AS n_correct,
           n_correct / n_gold AS accuracy, parent_run
    FROM graded JOIN deciles USING (example_id) GROUP BY run, decile, parent_run
)
SELECT own.*, own.accuracy / nullif(parent.accuracy, 0) AS retention
FROM scores own LEFT JOIN scores parent ON parent.run = own.parent_run AND parent.decile = own.decile
"""

FORGETTING_TRANSITIONS = f"""
WITH {sql.GRADED}
SELECT own.run, own.parent_run,
       count(*) FILTER (own.correct AND parent.correct) AS n_kept,
       count(*) FILTER (NOT own.correct AND parent.correct) AS n_forgotten,
       count(*) FILTER (own.correct AND NOT parent.correct) AS n_gained,
       count(*) FILTER (NOT own.correct AND NOT parent.correct) AS n_never,
       n_forgotten / nullif(n_kept + n_forgotten, 0) AS forgetting_rate,
       (n_gained - n_forgotten) / nullif(sqrt(n_gained + n_forgotten), 0) AS change_z
FROM {_PARENT_JOIN} GROUP BY own.run, own.parent_run
"""

MOST_FORGOTTEN_EXAMPLES = f"""
WITH {sql.GRADED}, counts AS (
    SELECT own.example_id, count(*) AS n_known, count(*) FILTER (NOT own.correct) AS n_forgotten
    FROM {_PARENT_JOIN} WHERE parent.correct GROUP BY ALL
)
SELECT example_id, row_number() OVER (ORDER BY n_forgotten DESC, n_known, example_id) AS place,
       question, final_decision, n_known, n_forgotten
FROM counts JOIN gold USING (example_id) WHERE n_forgotten > 0 QUALIFY place <= 100
"""

REPLAY_BENEFIT = f"""
WITH {sql.GRADED}
SELECT own.run, plain.run AS plain_run, own.parent_run, count(*) FILTER (own.correct) AS n_correct,
       count(*) FILTER (plain.correct) AS plain_correct, count(*) FILTER (parent.correct) AS parent_correct,
       count(*) FILTER (own.correct AND parent.correct AND NOT plain.correct) AS n_rescued,
       if(parent_correct > plain_correct, (n_correct - plain_correct) / (parent_correct - plain_correct), NULL)
           AS recovered_share
FROM {_PARENT_JOIN} JOIN graded plain ON plain.run = split_part(own.run, '-', 1) AND plain.example_id = own.example_id
WHERE own.run LIKE '%-%' GROUP BY own.run, plain.run, own.parent_run
"""

ANCESTOR_RETENTION = f"""
WITH RECURSIVE {sql.GRADED}, {sql.LINEAGE_WALK}
SELECT walk.run, name AS ancestor, (len(chain) - 1)::INT AS depth, count(*) FILTER (own.correct) AS n_correct,
       count(*) FILTER (earlier.correct) AS ancestor_correct,
       count(*) FILTER (own.correct AND earlier.correct) AS n_kept,
       n_correct / nullif(ancestor_correct, 0) AS retention
FROM walk JOIN graded own USING (run) JOIN graded earlier ON earlier.run = name AND earlier.example_id = own.example_id
WHERE len(chain) > 1 GROUP BY walk.run, name, chain
"""

RERUN_DRIFT = f"""
WITH answers AS (
    SELECT batch, run, example_id, arg_max({sql.answer("prediction")}, prediction_id) AS answer
    FROM predictions WHERE example_id IS NOT NULL GROUP BY ALL
), files AS (
    SELECT run, batch, count(DISTINCT example_id) AS n,
           lag(batch) OVER earlier AS previous_batch, lag(n) OVER earlier AS previous_n
    FROM predictions GROUP BY run, batch WINDOW earlier AS (PARTITION BY run ORDER BY batch)
)
SELECT files.run, files.batch, previous_batch, count(former.answer) AS n_shared,
       count(*) FILTER (former.answer <> latter.answer) AS n_changed, n - n_shared AS n_added,
       previous_n - n_shared AS n_dropped, n_changed / nullif(n_shared, 0) AS changed_share
FROM files LEFT JOIN answers latter USING (run, batch)
LEFT JOIN answers former
    ON former.run = files.run AND former.batch = previous_batch AND former.example_id = latter.example_id
WHERE previous_batch IS NOT NULL GROUP BY files.run, files.batch, previous_batch, n, previous_n
"""

RUN_AGREEMENT = f"""
WITH {sql.GRADED}, usable AS (SELECT run, example_id, answer FROM graded WHERE answer IN ('yes', 'no', 'maybe'))
SELECT a.run AS run_a, b.run AS run_b, count(*) AS n_shared, count(*) FILTER (a.answer = b.answer) AS n_agree,
       n_agree / n_shared AS agreement,
       avg((a.answer = 'yes')::INT) * avg((b.answer = 'yes')::INT)
           + avg((a.answer = 'no')::INT) * avg((b.answer = 'no')::INT)
           + avg((a.answer = 'maybe')::INT) * avg((b.answer = 'maybe')::INT) AS chance_agreement
FROM usable a JOIN usable b ON a.example_id = b.example_id AND a.run < b.run GROUP BY a.run, b.run
"""
