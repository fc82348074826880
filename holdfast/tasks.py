"""Task definitions: prompt templates and label aliases."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from holdfast.functions.templates import fill_template
from holdfast.functions.text import normalize_text, strip, replace_values


@dataclass(frozen=True)
class Task:
    """A multiple-choice task. Registering a new task requires only these fields.

    Attributes:
        name: the lowercase tag that identifies the task's rows in a multi-task table.
        template: the prompt template, with a ``{placeholder}`` for each input.
        inputs: the columns that fill the template.
        label_column: the column that holds the expected answer.
        aliases: maps each canonical label to its aliases, in option letter order.
        null_text: the text substituted for null values.
    """

    name: str
    template: str
    inputs: tuple[str, ...]
    label_column: str
    aliases: Mapping[str, tuple[str, ...]]
    null_text: str = ""

    @property
    def columns(self) -> tuple[str, ...]:
        """The required columns of a labelled example."""
        return (*self.inputs, self.label_column)

    @property
    def classes(self) -> list[str]:
        """The canonical labels, in option order."""
        return list(self.aliases)

    @property
    def letters(self) -> list[str]:
        """The option letter of each class."""
        return list(ascii_uppercase[: len(self.aliases)])

    @property
    def answers(self) -> list[str]:
        """The lowercase class labels used for scoring."""
        return [label.lower() for label in self.aliases]

    def prompt(self) -> Column:
        """Render the prompt template, without the answer."""
        return fill_template(self.template, self.inputs, self.null_text)

    def normalize(self, label_col: str) -> Column:
        """Trim ``label_col`` and map aliases to canonical labels; unknown values pass through."""
        alias_to_label = {
            alias: label for label, aliases in self.aliases.items() for alias in aliases
        }
        return replace_values(
            strip(coalesce(col(label_col).cast("string"), lit(self.null_text))),
            alias_to_label,
        )

    def target(self) -> Column:
        """Return the normalized label that the model is expected to output."""
        return self.normalize(self.label_column)

    def training_text(self) -> Column:
        """Concatenate the prompt and target with a space and trim the result."""
        return strip(concat(self.prompt(), lit(" "), self.target()))


QA = Task(
    name="qa",
    template=(
        "Read the evidence and settle the question.\n\nQuestion: {question}\nEvidence: {context}\n\n"
        "A. Yes\nB. No\nC. Maybe\n\nWrite a single letter.\nAnswer:\n"
    ),
    inputs=("question", "context"),
    label_column="final_decision",
    # Accepted label aliases for each class of the QA task.
    aliases={
        "Yes": ("A", "a", "yes"),
        "No": ("B", "b", "no"),
        "Maybe": ("C", "c", "maybe"),
    },
)

STRESS = Task(
    name="stress",
    template=(
        "Read the post and say whether its author is stressed.\n\nForum: {subreddit}\nPost: {text}\n\n"
        "A. Stress\nB. No Stress\n\nWrite a single letter.\nAnswer:\n"
    ),
    inputs=("subreddit", "text"),
    label_column="label",
    # Accepted label aliases for each class of the stress task. Tools that infer the schema
    # convert 1 and 0 to 1.0 and 0.0 when a multi-task file has missing labels.
    aliases={
        "Stress": ("1", "1.0", "A", "a", "stress"),
        "No Stress": ("0", "0.0", "B", "b", "no stress"),
    },
)

TASKS = (QA, STRESS)


def with_templates(templates: DataFrame, tasks: Sequence[Task] = TASKS) -> list[Task]:
    """Return ``tasks`` with templates overridden by any matching rows of a ``(task, template_text)`` table."""
    matching_templates = templates.where(
        col("task").isin([task.name for task in tasks])
    )
    overrides = dict(matching_templates.select("task", "template_text").collect())
    return [
        replace(task, template=overrides.get(task.name, task.template))
        for task in tasks
    ]


def normalize_task_tag(tag_col: str = "dataset") -> Column:
    """Normalize ``tag_col`` to a task name, ignoring case and surrounding whitespace."""
    return normalize_text(col(tag_col).cast("string"))


def by_task(tasks: Sequence[Task], build_expr: Callable[[Task], Column]) -> Column:
    """Evaluate ``build_expr`` for the task named in each row's ``task`` column; unknown tasks yield null."""
    branches = [when(col("task") == task.name, build_expr(task)) for task in tasks]
    return coalesce(*branches) if branches else lit(None).cast("string")
