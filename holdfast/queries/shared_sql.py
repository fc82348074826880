"""DuckDB SQL fragments shared by the ``*_sql`` modules, written for readability rather than performance."""

SPACE = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def normalize_text(text: str) -> str:
    return f"lower({strip(text)})"


def words(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{SPACE}]+')"


def answer(prediction: str) -> str:
    normalized = normalize_text(f"coalesce({prediction}, '')")
    return f"CASE {normalized} WHEN 'a' THEN 'yes' WHEN 'b' THEN 'no' WHEN 'c' THEN 'maybe' ELSE {normalized} END"


def is_correct(prediction: str) -> str:
    return f"coalesce(nullif({answer(prediction)}, '') = lower(final_decision), false)"


def extract_answer(generation: str) -> str:
    token = rf"regexp_extract(coalesce({generation}, ''), '(?i)answer:[{SPACE}]*([^{SPACE}.,;:!?)\]]*)', 1)"
    return f"""CASE WHEN lower({token}) LIKE 'yes%' THEN 'Yes' WHEN lower({token}) LIKE 'no%' THEN 'No'
               WHEN lower({token}) LIKE 'maybe%' THEN 'Maybe' ELSE {token} END"""


def qa_target(label: str = "final_decision") -> str:
    text = strip(f"coalesce({label}, '')")
    return f"""CASE WHEN {text} IN ('A', 'a', 'yes') THEN 'Yes' WHEN {text} IN ('B', 'b', 'no') THEN 'No'
               WHEN {text} IN ('C', 'c', 'maybe') THEN 'Maybe' ELSE {text} END"""


def stress_target() -> str:
    text = strip("coalesce(label, '')")
    return f"""CASE WHEN {text} IN ('1', '1.0', 'A', 'a', 'stress') THEN 'Stress'
               WHEN {text} IN ('0', '0.0', 'B', 'b', 'no stress') THEN 'No Stress' ELSE {text} END"""


def _prompt(first_col: str, second_col: str) -> str:
    template_parts = f"string_split(template_text, '{{{first_col}}}')"
    rendered_parts = f"[replace(piece, '{{{second_col}}}', coalesce({second_col}, '')) FOR piece IN {template_parts}]"
    return f"list_reduce({rendered_parts}, lambda head, piece: head || coalesce({first_col}, '') || piece)"


QA_PROMPT = _prompt("question", "context")
STRESS_PROMPT = _prompt("subreddit", "text")
QA_TEXT = strip(f"{QA_PROMPT} || ' ' || {qa_target()}")
STRESS_TEXT = strip(f"{STRESS_PROMPT} || ' ' || {stress_target()}")

GOLD = "gold AS (SELECT * FROM qa_examples WHERE split = 'test')"

# ``runs`` maps each run to its parent; ``graded`` has one row per run and gold example, including unanswered ones.
GRADED = f"""{GOLD},
runs AS (
    SELECT run, parent_run FROM (SELECT DISTINCT run FROM predictions)
    LEFT JOIN run_families ON family = split_part(run, '-', 1)
),
newest AS (
    SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY run, example_id ORDER BY prediction_id DESC) = 1
),
graded AS (
    SELECT run, parent_run, example_id, final_decision, prediction_id, prediction,
           {answer("prediction")} AS answer, {is_correct("prediction")} AS correct
    FROM (SELECT run, parent_run, example_id, final_decision FROM runs, gold) LEFT JOIN newest USING (run, example_id)
)"""

# Computes accuracy and retention from the ``counts(run, n_correct)`` and ``gold`` CTEs.
RETENTION_OF_COUNTS = """
SELECT own.run, n_gold, own.n_correct, own.n_correct / n_gold AS accuracy, parent_run,
       (own.n_correct / n_gold) / nullif(parent.n_correct / n_gold, 0) AS retention
FROM counts own
JOIN (SELECT count(*) AS n_gold FROM gold) ON n_gold > 0
LEFT JOIN run_families ON family = split_part(own.run, '-', 1)
LEFT JOIN counts parent ON parent.run = parent_run
"""

# Traverses the lineage of each run in ``runs``, starting at the run itself. Requires WITH RECURSIVE.
LINEAGE_WALK = """walk(run, name, chain) AS (
    SELECT run, run, [run] FROM runs
    UNION ALL
    SELECT run, parent_run, list_append(chain, parent_run)
    FROM walk JOIN run_families ON family = split_part(name, '-', 1)
    WHERE parent_run IS NOT NULL AND NOT list_contains(chain, parent_run)
)"""


def last_rows(logs_table: str, loss_col: str, tiebreak_col: str = "log_id") -> str:
    return f"""(SELECT * FROM {logs_table} WHERE step IS NOT NULL AND {loss_col} IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY run ORDER BY step DESC, {tiebreak_col} DESC) = 1)"""
