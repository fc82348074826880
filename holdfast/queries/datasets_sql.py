"""DuckDB SQL equivalents of the queries in :mod:`holdfast.queries.datasets`."""

from holdfast.queries.shared_sql import normalize_text

_LABELS = """labels AS (
    SELECT 'qa' AS dataset, split, final_decision AS label FROM qa_examples
    UNION ALL SELECT 'stress', split, label FROM stress_posts
)"""

REQUIRE_COLUMNS = r"""
WITH requirements(requirement, names) AS (VALUES
    ('qa', ['question', 'context', 'final_decision']), ('stress', ['subreddit', 'text', 'label']),
    ('mixed', ['dataset']), ('inference', ['question', 'context'])
), lines AS (
    SELECT file_path, regexp_split_to_array(regexp_replace(coalesce(csv_text, ''), '^\x{feff}', ''), '\r?\n') AS lines
    FROM dataset_files
), headers AS (
    SELECT file_path,
           regexp_extract_all(',' || coalesce([l FOR l IN lines IF l <> ''][1], ''), ',(("[^"]*")*[^,]*)', 1) AS header
    FROM lines
), checks AS (
    SELECT file_path, requirement, [n FOR n IN names IF NOT list_has_any(header, [n, '"' || n || '"'])] AS absent
    FROM headers, requirements
)
SELECT file_path, requirement, len(absent) = 0 AS passed, coalesce(array_to_string(absent, ','), '') AS missing
FROM checks
"""

TAG_AND_REWRITE_DATASETS = """
SELECT dataset, example_id, split, nullif(topic, '') AS topic, nullif(subreddit, '') AS subreddit,
       nullif(text, '') AS text, nullif(label, '') AS label, nullif(question, '') AS question,
       nullif(context, '') AS context, nullif(final_decision, '') AS final_decision
FROM (SELECT 'qa' AS dataset, * FROM qa_examples UNION ALL BY NAME SELECT 'stress' AS dataset, * FROM stress_posts)
"""

SPLIT_SHARES = f"""
WITH {_LABELS}
SELECT dataset, split, count(*) AS n_rows, (sum(n_rows) OVER (PARTITION BY dataset))::BIGINT AS n_total,
       n_rows / n_total AS share
FROM labels GROUP BY dataset, split
"""

LABEL_DISTRIBUTION = f"""
WITH {_LABELS}
SELECT dataset, split, label, count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY dataset, split) AS share,
       row_number() OVER (PARTITION BY dataset, split ORDER BY n_rows DESC, label) AS place
FROM (SELECT * FROM labels UNION ALL SELECT dataset, 'all', label FROM labels WHERE split <> 'all')
WHERE label IS NOT NULL GROUP BY dataset, split, label
"""

MIX_SIZES = f"""
SELECT folder, first(task ORDER BY n DESC, task) AS base_task, max(n) AS n_before, sum(n)::BIGINT AS n_after,
       (n_after - n_before) / n_after AS added_share
FROM (
    SELECT folder, coalesce({normalize_text("dataset")}, '') AS task, count(*) AS n
    FROM mixed_examples WHERE split = 'train' GROUP BY ALL
) GROUP BY folder
"""
